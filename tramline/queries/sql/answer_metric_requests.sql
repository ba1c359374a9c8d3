-- uses: resolved_metric_requests, matches_by_request AS grouped_matches, grouped_metrics
SELECT request_id, CASE WHEN valid THEN 'ok' ELSE 'rejected' END AS status,
       g.grp.group_value AS group_value, (to_json(g) ->> metric_name)::DOUBLE AS value
FROM resolved_metric_requests r LEFT JOIN grouped_metrics g ON g.grp.request_id = r.request_id
