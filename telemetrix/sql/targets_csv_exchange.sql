SELECT user_id, segment, requested_amount, applied_at, profitable FROM targets
