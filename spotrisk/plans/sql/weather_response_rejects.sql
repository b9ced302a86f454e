SELECT response_id, region, reason FROM ({checked_responses}) WHERE reason IS NOT NULL
