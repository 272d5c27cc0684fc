WITH observed AS (
    SELECT spell_no > 1 AS is_return, lapsed,
           (if(lapsed, end_date, DATE '2024-02-29') - start_date)::INT AS days
    FROM {{membership_spells}} WHERE start_date <= '2024-02-29'),
steps AS (
    SELECT is_return, days, count(*) FILTER (lapsed) AS lost,
           count(*) FILTER (NOT lapsed) AS censored,
           (SELECT count(*) FROM observed AS other
            WHERE other.is_return = spell.is_return AND other.days >= spell.days) AS at_risk
    FROM observed AS spell GROUP BY is_return, days)
SELECT *, product(1 - lost / at_risk) OVER (PARTITION BY is_return ORDER BY days) AS survival
FROM steps
