-- uses: replayed_answers as plan_responses, flatten_plan_responses
SELECT * FROM flatten_plan_responses
