-- uses: estimate_stop_events as stop_events, described_legs as planned_legs
-- uses: match_legs_earliest as matched_legs, transfer_report
SELECT * FROM transfer_report
