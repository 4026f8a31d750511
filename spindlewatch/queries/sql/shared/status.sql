CASE WHEN probability > 0.7 THEN 'CRITICAL' WHEN probability > 0.5 THEN 'WARNING' ELSE 'HEALTHY' END
