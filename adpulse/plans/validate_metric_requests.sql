SELECT request_id, s AS start, e AS "end", error FROM ({{parsed_requests}}) r
