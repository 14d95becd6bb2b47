-- uses: latest_purchases, fund_type_codes
SELECT uid, fund_code, fund_type FROM latest_purchases JOIN fund_type_codes USING (fund_code)
