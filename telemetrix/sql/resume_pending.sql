SELECT DISTINCT user_id FROM targets WHERE user_id NOT IN (1) AND user_id NOT IN (SELECT user_id FROM feature_history)
