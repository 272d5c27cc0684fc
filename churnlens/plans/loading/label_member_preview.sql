SELECT msno, is_churn, city FROM train_label LEFT JOIN members USING (msno)
ORDER BY msno NULLS LAST, is_churn NULLS LAST, city NULLS LAST LIMIT 10
