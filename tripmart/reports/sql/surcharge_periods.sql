-- Runs of delivered months in which the commonest positive amount of a flat charge is the same, and not rare.
WITH charges AS (
    SELECT
        service_type, make_date(year, month, 1) AS first_day,
        unnest(['mta_tax', 'improvement_surcharge', 'congestion_surcharge', 'airport_fee']) AS charge,
        unnest([mta_tax, improvement_surcharge, congestion_surcharge, airport_fee])::FLOAT AS amount
    FROM regular_records
),
frequencies AS (
    SELECT service_type, charge, first_day, if(isfinite(amount) AND amount > 0, amount, NULL) AS levied, count(*) AS n
    FROM charges
    GROUP BY ALL
),
months AS (
    SELECT
        service_type, charge, first_day, max(n) FILTER (levied IS NOT NULL) AS charged, sum(n) AS records,
        if(charged / records >= 0.01, first(levied ORDER BY levied IS NULL, n DESC, levied), NULL) AS amount
    FROM frequencies
    GROUP BY service_type, charge, first_day
),
ends AS (
    SELECT
        *,
        (
            SELECT min(later.first_day)
            FROM months AS later
            WHERE later.service_type = months.service_type AND later.charge = months.charge
                AND later.first_day > months.first_day AND later.amount IS DISTINCT FROM months.amount
        ) AS valid_to
    FROM months
    WHERE amount IS NOT NULL
)
SELECT service_type, charge, amount, min(first_day) AS valid_from, valid_to, sum(charged) / sum(records) AS share
FROM ends
GROUP BY ALL
