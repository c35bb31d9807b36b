SELECT * FROM targets WHERE user_id IN (SELECT user_id FROM feature_history)
