-- uses: cart_members
SELECT
    row_number() OVER (ORDER BY currency_code) AS currency_key,
    currency_code,
    coalesce(name, currency_code || ' Currency') AS currency_name,
    coalesce(symbol, currency_code) AS currency_symbol
FROM (SELECT currency_code FROM cart_members UNION SELECT currency_code FROM exchange_rate_monthly)
-- English names by ISO code.
LEFT JOIN (VALUES
    ('AUD', 'Australian Dollar'), ('BGN', 'Bulgarian Lev'), ('BOB', 'Bolivian Boliviano'), ('BRL', 'Brazilian Real'),
    ('CAD', 'Canadian Dollar'), ('CHF', 'Swiss Franc'), ('CLP', 'Chilean Peso'), ('COP', 'Colombian Peso'),
    ('CRC', 'Costa Rican Colón'), ('CZK', 'Czech Koruna'), ('DOP', 'Dominican Peso'), ('EUR', 'Euro'),
    ('GBP', 'British Pound'), ('GTQ', 'Guatemalan Quetzal'), ('HKD', 'Hong Kong Dollar'), ('HRK', 'Croatian Kuna'),
    ('HUF', 'Hungarian Forint'), ('INR', 'Indian Rupee'), ('JPY', 'Japanese Yen'), ('KWD', 'Kuwaiti Dinar'),
    ('MXN', 'Mexican Peso'), ('NZD', 'New Zealand Dollar'), ('PEN', 'Peruvian Sol'), ('PHP', 'Philippine Peso'),
    ('PLN', 'Polish Zloty'), ('PYG', 'Paraguayan Guaraní'), ('RON', 'Romanian Leu'), ('RSD', 'Serbian Dinar'),
    ('SEK', 'Swedish Krona'), ('SGD', 'Singapore Dollar'), ('TRY', 'Turkish Lira'), ('USD', 'US Dollar'),
    ('UYU', 'Uruguayan Peso'), ('VND', 'Vietnamese Dong'), ('UNKNOWN', 'Unknown Currency')
) AS names(currency_code, name) USING (currency_code)
-- Currencies that are shown with a symbol.
LEFT JOIN (VALUES
    ('BRL', 'R$'), ('EUR', '€'), ('GBP', '£'), ('INR', '₹'), ('JPY', '¥'), ('TRY', '₺'), ('USD', '$'), ('VND', '₫')
) AS symbols(currency_code, symbol) USING (currency_code)
