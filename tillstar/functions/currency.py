"""Map the currency labels that stores display to ISO codes, names and symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, lit

from tillstar.functions.literals import map_lookup
from tillstar.functions.text import strip

UNKNOWN = "UNKNOWN"

# ISO code -> (English name, store display labels other than the code itself).
CURRENCIES = {
    "AUD": ("Australian Dollar", ["AU $"]),
    "BGN": ("Bulgarian Lev", ["лв.", "ЛВ."]),
    "BOB": ("Bolivian Boliviano", ["BOB Bs", "BOB BS"]),
    "BRL": ("Brazilian Real", ["R$"]),
    "CAD": ("Canadian Dollar", ["CAD $"]),
    "CHF": ("Swiss Franc", []),
    "CLP": ("Chilean Peso", []),
    "COP": ("Colombian Peso", ["COP $"]),
    "CRC": ("Costa Rican Colón", ["CRC ₡"]),
    "CZK": ("Czech Koruna", ["Kč", "KČ"]),
    "DOP": ("Dominican Peso", ["DOP $"]),
    "EUR": ("Euro", ["€"]),
    "GBP": ("British Pound", ["£"]),
    "GTQ": ("Guatemalan Quetzal", ["GTQ Q"]),
    "HKD": ("Hong Kong Dollar", ["HKD $"]),
    "HRK": ("Croatian Kuna", ["kn", "KN"]),
    "HUF": ("Hungarian Forint", ["Ft", "FT"]),
    "INR": ("Indian Rupee", ["₹"]),
    "JPY": ("Japanese Yen", ["￥", "¥"]),
    "KWD": ("Kuwaiti Dinar", ["د.ك", "د.ك.\N{RIGHT-TO-LEFT MARK}"]),
    "MXN": ("Mexican Peso", ["MXN $"]),
    "NZD": ("New Zealand Dollar", ["NZD $"]),
    "PEN": ("Peruvian Sol", ["PEN S/."]),
    "PHP": ("Philippine Peso", ["₱"]),
    "PLN": ("Polish Zloty", ["zł", "ZŁ"]),
    "PYG": ("Paraguayan Guaraní", ["₲"]),
    "RON": ("Romanian Leu", []),
    "RSD": ("Serbian Dinar", ["din.", "DIN."]),
    "SEK": ("Swedish Krona", ["kr", "KR"]),
    "SGD": ("Singapore Dollar", ["SGD $"]),
    "TRY": ("Turkish Lira", ["₺"]),
    "USD": ("US Dollar", ["$", "USD $"]),
    "UYU": ("Uruguayan Peso", []),
    "VND": ("Vietnamese Dong", ["₫"]),
    UNKNOWN: ("Unknown Currency", [""]),
}

# Labels matched case-insensitively. Keys must be uppercase.
CASE_INSENSITIVE_LABELS = {"LEI": "RON"}

# Currencies that reports show with a symbol instead of their code.
SYMBOLS = {
    "BRL": "R$",
    "EUR": "€",
    "GBP": "£",
    "INR": "₹",
    "JPY": "¥",
    "TRY": "₺",
    "USD": "$",
    "VND": "₫",
}

_CODE_BY_LABEL = {
    label: code for code, (_, labels) in CURRENCIES.items() for label in labels
}
_NAME_BY_CODE = {code: name for code, (name, _) in CURRENCIES.items()}


def currency_code(label: Column | str) -> Column:
    """Map a display label to its ISO code. Unmapped labels are uppercased; missing ones become ``UNKNOWN``."""
    trimmed = strip(label)
    upper = F.upper(trimmed)
    return coalesce(
        map_lookup(trimmed, _CODE_BY_LABEL),
        map_lookup(upper, CASE_INSENSITIVE_LABELS),
        upper,
        lit(UNKNOWN),
    )


def currency_name(code: Column | str) -> Column:
    """Return the English name for a currency code, falling back to ``<code> Currency``."""
    return coalesce(map_lookup(code, _NAME_BY_CODE), concat(code, lit(" Currency")))


def currency_symbol(code: Column | str) -> Column:
    """Return the symbol for a currency code, falling back to the code itself."""
    return coalesce(map_lookup(code, SYMBOLS), code)
