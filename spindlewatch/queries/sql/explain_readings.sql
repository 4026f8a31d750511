WITH RECURSIVE $readings,
inputs AS (SELECT udi, 'current' AS model_name, $features AS x FROM unique_readings),
$explained
SELECT udi, margin, probability, if(margin IS NULL, NULL, base_value) AS base_value,
    phi[1] AS air_temp_impact, phi[2] AS proc_temp_impact, phi[3] AS temp_diff_impact,
    phi[4] AS rpm_impact, phi[5] AS torque_impact, phi[6] AS tool_wear_impact,
    phi[7] AS high_rpm_impact, phi[8] AS high_tool_wear_impact
FROM explained JOIN base_values USING (model_name)
