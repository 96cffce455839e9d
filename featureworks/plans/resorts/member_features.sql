WITH stays AS (
    SELECT *, coalesce(isfinite(amount_spent), false) AS labelled,
        try_strptime(regexp_extract(checkin_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS checkin,
        try_strptime(regexp_extract(checkout_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS checkout
    FROM reservations
), members AS (
    SELECT memberid, labelled, count(*) AS visits, avg(checkout - checkin) AS mean_nights,
        avg(abs(roomnights::BIGINT)) AS mean_roomnights,
        (min(min(checkin)) OVER (PARTITION BY labelled) - max(checkin))::INT AS recency_days
    FROM stays GROUP BY memberid, labelled
), regions AS (
    SELECT resort_region_code, avg(amount_spent) AS region_spend FROM stays WHERE labelled GROUP BY 1
), room_types AS (
    SELECT room_type_booked_code, avg(amount_spent) AS room_type_spend FROM stays WHERE labelled GROUP BY 1
)
SELECT reservation_id, labelled, visits, mean_nights, mean_roomnights, recency_days,
    region_spend, room_type_spend
FROM stays
LEFT JOIN members USING (memberid, labelled)
LEFT JOIN regions USING (resort_region_code)
LEFT JOIN room_types USING (room_type_booked_code)
