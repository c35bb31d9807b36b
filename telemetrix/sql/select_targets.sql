SELECT DISTINCT user_id FROM targets WHERE user_id NOT IN (1)
