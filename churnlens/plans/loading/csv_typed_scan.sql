SELECT delivery_id, texts['msno'] AS msno, days['date'] AS date,
       texts['num_25']::DOUBLE AS num_25, texts['num_50']::DOUBLE AS num_50,
       texts['num_75']::DOUBLE AS num_75, texts['num_985']::DOUBLE AS num_985,
       texts['num_100']::DOUBLE AS num_100, texts['num_unq']::DOUBLE AS num_unq,
       texts['total_secs']::DOUBLE AS total_secs
FROM {{accepted_records}} WHERE target_table = 'user_logs'
