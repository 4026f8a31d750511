CASE WHEN torque_nm > 60 THEN 'High Torque'
    WHEN tool_wear_min > 200 THEN 'High Tool Wear' ELSE 'Normal' END
