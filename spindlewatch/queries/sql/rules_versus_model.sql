WITH $log, $shown_log
SELECT alert_reason, status, count(*) AS predictions,
    count(*) FILTER (failure_target IN (0, 1)) AS labelled,
    count(*) FILTER (failure_target = 1) AS failures,
    failures / nullif(labelled, 0) AS failure_rate,
    failures / nullif(sum(failures) OVER (), 0) AS share_of_failures
FROM shown_log GROUP BY alert_reason, status
