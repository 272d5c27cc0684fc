WITH records AS (
    SELECT *, list_transform(fields, lambda field: nullif(field, '')) AS texts
    FROM {{delivered_lines}} WHERE target_table = 'billing_transactions' AND line_no > 1),
cells AS (
    SELECT delivery_id, unnest(texts) AS text, generate_subscripts(texts, 1) AS place FROM records),
refused AS (
    SELECT delivery_id FROM records WHERE len(fields) IS DISTINCT FROM 9
    UNION
    SELECT delivery_id FROM cells
    WHERE place > 1 AND text IS NOT NULL AND CASE
        WHEN place IN (4, 5) THEN NOT regexp_full_match(text, {{number_pattern}})
                                  OR try_cast(text AS DECIMAL(38, 9)) IS NULL
        ELSE NOT regexp_full_match(text, ' *[+-]?[0-9]+ *') OR try_cast(text AS INT) IS NULL END)
SELECT delivery_id,
       CASE WHEN line NOT LIKE ',%' THEN fields[1] END AS msno,
       texts[2]::INT AS payment_method_id, texts[3]::INT AS payment_plan_days,
       texts[4]::DECIMAL(38, 9) AS plan_list_price, texts[5]::DECIMAL(38, 9) AS actual_amount_paid,
       texts[6]::INT AS is_auto_renew, texts[7]::INT AS transaction_date,
       texts[8]::INT AS membership_expire_date, texts[9]::INT AS is_cancel
FROM records ANTI JOIN refused USING (delivery_id)
