-- Payment methods and card tipping per service and month.
WITH marked AS (
    SELECT
        *, payment_type = 'Credit Card' AND isfinite(tip_amount) AND isfinite(fare_amount) AND fare_amount > 0 AS rated
    FROM fact_trips
)
SELECT
    service_type, year, month,
    count(*) AS trips,
    count(*) FILTER (payment_type = 'Credit Card') AS credit_card,
    count(*) FILTER (payment_type = 'Cash') AS cash,
    count(*) FILTER (payment_type = 'No Charge') AS no_charge,
    count(*) FILTER (payment_type = 'Dispute') AS dispute,
    count(*) FILTER (payment_type = 'Voided Trip') AS voided_trip,
    count(*) FILTER (payment_type = 'Unknown') AS unknown_payment,
    sum(tip_amount) FILTER (rated) / sum(fare_amount) FILTER (rated) AS card_tip_rate
FROM marked
GROUP BY ALL
