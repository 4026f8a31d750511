round_even(probability * 10000, 0) / 100 AS risk_percent,
CASE WHEN probability > 0.5 THEN 'CRITICAL FAILURE RISK'
    WHEN probability <= 0.5 THEN 'Normal Operations' END AS risk_label
