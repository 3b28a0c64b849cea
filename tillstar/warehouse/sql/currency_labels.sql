-- The labels that stores display, by the ISO code that they stand for.
SELECT code, unnest(labels) AS label
FROM (VALUES
    ('AUD', ['AU $']), ('BGN', ['лв.', 'ЛВ.']), ('BOB', ['BOB Bs', 'BOB BS']), ('BRL', ['R$']),
    ('CAD', ['CAD $']), ('COP', ['COP $']), ('CRC', ['CRC ₡']), ('CZK', ['Kč', 'KČ']), ('DOP', ['DOP $']),
    ('EUR', ['€']), ('GBP', ['£']), ('GTQ', ['GTQ Q']), ('HKD', ['HKD $']), ('HRK', ['kn', 'KN']),
    ('HUF', ['Ft', 'FT']), ('INR', ['₹']), ('JPY', ['￥', '¥']), ('KWD', ['د.ك', 'د.ك.' || chr(8207)]),
    ('MXN', ['MXN $']), ('NZD', ['NZD $']), ('PEN', ['PEN S/.']), ('PHP', ['₱']), ('PLN', ['zł', 'ZŁ']),
    ('PYG', ['₲']), ('RSD', ['din.', 'DIN.']), ('SEK', ['kr', 'KR']), ('SGD', ['SGD $']), ('TRY', ['₺']),
    ('USD', ['$', 'USD $']), ('VND', ['₫']), ('UNKNOWN', [''])
) AS displayed(code, labels)
