-- uses: weekly_exposure
SELECT * FROM weekly_exposure
