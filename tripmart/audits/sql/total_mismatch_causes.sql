-- The totals that do not add up, by the first charge that is exactly what they lack or hold in excess.
WITH unbalanced AS (
    SELECT trip.*, trip.total_amount - charges AS excess
    FROM staged_trips AS trip JOIN total_amount_mismatches USING (service_type, id)
),
explained AS (
    SELECT
        *,
        CASE
            WHEN abs(abs(excess) - abs(fare_amount)) <= 0.005 THEN {name: 'fare_amount', amount: fare_amount}
            WHEN abs(abs(excess) - abs(extra)) <= 0.005 THEN {name: 'extra', amount: extra}
            WHEN abs(abs(excess) - abs(mta_tax)) <= 0.005 THEN {name: 'mta_tax', amount: mta_tax}
            WHEN abs(abs(excess) - abs(tip_amount)) <= 0.005 THEN {name: 'tip_amount', amount: tip_amount}
            WHEN abs(abs(excess) - abs(tolls_amount)) <= 0.005 THEN {name: 'tolls_amount', amount: tolls_amount}
            WHEN abs(abs(excess) - abs(ehail_fee)) <= 0.005 THEN {name: 'ehail_fee', amount: ehail_fee}
            WHEN abs(abs(excess) - abs(improvement_surcharge)) <= 0.005
                THEN {name: 'improvement_surcharge', amount: improvement_surcharge}
            WHEN abs(abs(excess) - abs(congestion_surcharge)) <= 0.005
                THEN {name: 'congestion_surcharge', amount: congestion_surcharge}
            WHEN abs(abs(excess) - abs(airport_fee)) <= 0.005 THEN {name: 'airport_fee', amount: airport_fee}
        END AS culprit
    FROM unbalanced
)
SELECT
    service_type, vendorid,
    CASE WHEN culprit IS NULL THEN 'unexplained' WHEN excess * culprit.amount < 0 THEN 'left_out' ELSE 'doubled' END
        AS cause,
    culprit.name AS charge,
    count(*) AS trips,
    sum(excess) AS excess_amount,
    min(make_date(year, month, 1)) AS first_month,
    max(make_date(year, month, 1)) AS last_month
FROM explained
GROUP BY ALL
