WITH parsed AS (
    SELECT reservation_id,
        coalesce(
            try_strptime(regexp_extract(booking_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE,
            try_strptime(regexp_extract(booking_date, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d')::DATE
                + if(booking_date LIKE '0000%', NULL, 0)
        ) AS booking,
        coalesce(
            try_strptime(regexp_extract(checkin_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE,
            try_strptime(regexp_extract(checkin_date, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d')::DATE
                + if(checkin_date LIKE '0000%', NULL, 0)
        ) AS checkin,
        coalesce(
            try_strptime(regexp_extract(checkout_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE,
            try_strptime(regexp_extract(checkout_date, '^\d{4}-\d\d?-\d\d?$'), '%Y-%m-%d')::DATE
                + if(checkout_date LIKE '0000%', NULL, 0)
        ) AS checkout,
        roomnights, if(isfinite(amount_spent), amount_spent, NULL) AS amount_spent
    FROM reservations
)
SELECT *,
    CASE
        WHEN booking IS NULL OR checkin IS NULL OR checkout IS NULL THEN 'bad_date'
        WHEN checkout < checkin THEN 'negative_stay'
        WHEN checkin < booking THEN 'negative_lead'
        WHEN roomnights IS NULL OR roomnights < 0 THEN 'bad_roomnights'
        ELSE 'ok'
    END AS status
FROM parsed
