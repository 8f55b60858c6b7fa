SELECT request_id, tier_end_date, tier_span FROM ({{routed_requests}}) r
