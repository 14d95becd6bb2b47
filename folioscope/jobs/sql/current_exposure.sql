-- uses: weekly_exposure
SELECT uid, stock_position FROM weekly_exposure WHERE date_trunc('week', end_time) = date_trunc('week', $as_of)
