-- uses: estimate_stop_events as stop_events, described_legs as planned_legs, infer_destinations
SELECT * FROM infer_destinations
