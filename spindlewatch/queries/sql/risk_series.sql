$fleet_chart
