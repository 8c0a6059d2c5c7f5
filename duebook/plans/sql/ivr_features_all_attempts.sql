-- uses: calls_dated_by_row as counted_calls, ivr_features
SELECT * FROM ivr_features
