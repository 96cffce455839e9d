WITH parsed AS (
    SELECT *,
        try_strptime(regexp_extract(booking_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS booking,
        try_strptime(regexp_extract(checkin_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS checkin,
        try_strptime(regexp_extract(checkout_date, '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE AS checkout
    FROM reservations
), spans AS (
    SELECT *, checkin - booking AS ahead, checkout - checkin AS nights,
        roomnights - (checkout - checkin) AS extra, abs(roomnights::BIGINT) AS booked
    FROM parsed
)
SELECT reservation_id,
    if(ahead >= 0, ahead, NULL)::INT AS lead_days,
    if(ahead < 0, 0, if(ahead > 125, 125, ahead))::INT AS lead_clipped,
    nights::INT AS nights_stay,
    if(extra < 0, 0, if(extra > 20, 20, extra))::INT AS extra_roomnights,
    if(booked > 20, 20, booked)::INT AS roomnights_clipped,
    if(year(checkin) = 2012, 2018, year(checkin))::INT AS checkin_year,
    month(checkin)::INT AS checkin_month,
    day(checkin)::INT AS checkin_day,
    (isodow(checkin) - 1)::INT AS checkin_weekday,
    quarter(checkin + INTERVAL 1 MONTH)::INT AS season,
    (state_code_residence = state_code_resort)::INT AS same_state
FROM spans
