timestamp_utc DESC, machine_id DESC NULLS LAST, product_id DESC NULLS LAST, type DESC NULLS LAST,
air_temperature_c DESC NULLS LAST, process_temperature_c DESC NULLS LAST,
rotational_speed_rpm DESC NULLS LAST, torque_nm DESC NULLS LAST, tool_wear_min DESC NULLS LAST,
failure_target DESC NULLS LAST, ml_failure_probability DESC NULLS LAST,
ml_prediction_lead DESC NULLS LAST
