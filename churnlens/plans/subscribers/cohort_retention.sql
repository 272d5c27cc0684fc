WITH spells AS (FROM {{membership_spells}}),
followed AS (
    SELECT msno, date_trunc('month', start_date)::DATE AS cohort_month,
           unnest(range(datediff('month', start_date, DATE '2024-03-31') + 1))::INT AS months_since
    FROM spells WHERE spell_no = 1)
SELECT cohort_month, months_since, count(DISTINCT followed.msno) AS cohort_size,
       count(DISTINCT spells.msno) AS retained, retained / cohort_size AS retention
FROM followed
LEFT JOIN spells ON spells.msno = followed.msno
    AND last_day(cohort_month + to_months(months_since)) BETWEEN start_date AND end_date
GROUP BY 1, 2
