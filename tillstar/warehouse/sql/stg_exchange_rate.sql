SELECT currency_code, exchange_rate_to_usd FROM exchange_rate
