(['Air Temp', 'Proc Temp', 'Temp Diff', 'RPM', 'Torque', 'Tool Wear', 'High RPM', 'High Tool Wear'])
