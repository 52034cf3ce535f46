"""Query plans: functions of (session, table folder) returning DataFrames."""
