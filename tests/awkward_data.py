"""Small input tables that are dense with edge cases.

All data is synthetic, including the addresses, and the malformed JSON and HTML are intentional.
Events are skewed so that one device has a third of them, and timestamps fall on every window boundary.
"""

import json
import random
from datetime import date, datetime, timezone
from decimal import Decimal

from tests.helpers import NEW_YEAR_EPOCH, make_checkout, make_event, member
from tillstar.enrichment.work_list import PRODUCT_EVENTS

NBSP = "\N{NO-BREAK SPACE}"

# The last two sort one way by code point and the other way in UTF-16.
IDS = [
    None,
    "",
    " ",
    "0",
    "9",
    "10",
    " 10",
    f"10{NBSP}",
    "a",
    "A",
    "\N{FULLWIDTH TILDE}",
    "\N{RING}",
]
PRODUCTS = IDS + [f"p{index}" for index in range(12)]
EVENT_TYPES = [
    *PRODUCT_EVENTS,
    *["checkout_success", "view_product_detail", "add_to_cart_action"] * 4,
    "CHECKOUT_SUCCESS",
    None,
]
IP_ADDRESSES = [
    *(
        None,
        "",
        "0.0.0.0",
        "255.255.255.255",
        "10.0.0.1",
        "10.0.0.15",
        "10.0.0.16",
        "10.0.1.0",
        "10.2.3.4",
        "99.9.9.9",
    ),
    *(
        "200.1.1.1",
        "10.0.0.01",
        "10.0.0.256",
        " 10.0.0.1",
        "10.0.0.1\n",
        "10.0.0",
        "::1",
        "1.1.1.1, 2.2.2.2",
        "١.٢.٣.٤",
    ),
]
EMAILS = [
    None,
    None,
    "",
    "\t",
    "ann@x.example",
    f" Ann@X.example{NBSP}",
    "bo@y.example",
    "a@b@c.example",
    "plain",
    "@",
]
PRICES = [
    *(
        None,
        "",
        f" {NBSP}",
        "10.00",
        "1,234.50",
        "1.234,56",
        "399,00",
        ",5",
        "1,5\n",
        "1.234.567",
        "$ 20.00",
        "-5",
        ".",
    ),
    *(
        "5.",
        ".5",
        "on request",
        "0.0000000005",
        "0.000000001",
        "12.345678912",
        "9999999999999.999999999",
    ),
    *("9999999999999.9999999995", "10000000000000", "10000000000000,00", "1" * 50),
]
# The extremes are as large as possible without their totals overflowing a bigint.
QUANTITIES = [None, 0, 1, 1, 1, 2, 3, -1, 10**9, 10**16, -(10**16)]
CURRENCY_LABELS = [
    None,
    "",
    "\t",
    "$",
    "$",
    "€",
    f"{NBSP}€ ",
    "usd",
    "Kč",
    "kč",
    "LeI",
    "د.ك.\N{RIGHT-TO-LEFT MARK}",
    "₫",
    "A$",
]
LOCAL_TIMES = [
    *(
        None,
        "",
        "2024-01-05 12:13:14",
        "2024-1-5 2:3:4",
        "2024-02-30 10:00:00",
        "2024-01-05T12:13:14",
    ),
    *(
        "2024-03-10 02:30:00",
        "2024-01-05 24:00:00",
        "2024-01-05 23:59:60",
        "2024-01-05 12:13:14\n",
        "0001-01-01 0:0:0",
    ),
]
URLS = [
    *(
        None,
        "",
        "https://www.quorvella.de.example",
        "https://www.quorvella.co.uk.example:8443/a/gold-ring_x.HTML?q=1",
    ),
    *(
        "http://quorvella.com.example/b/",
        "/d'arvo-3mm.htm#top",
        "HTTPS://quorvella.fr.example/x.html.html",
        "-_-",
    ),
    *(
        "http:///?next=https://quorvella.it.example/",
        f"app://shop/ÉTÉ{NBSP}-%C3%A9",
        "https://other.example/a//",
    ),
]
CAMPAIGN_TAGS = [None, None, None, "", " ", "Mail", " mail\t", "ads"]
GAPS = [
    0,
    0,
    1,
    60,
    60,
    600,
    1799,
    1800,
    1801,
    3599,
    3600,
    86_399,
    86_400,
    86_401,
    604_800,
    604_801,
]
EXPORT_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 1, 31),
    date(2024, 2, 1),
    date(2024, 5, 1),
]

NON_OBJECT_LINES = [
    *(
        "null",
        "7",
        '"text"',
        "[1, 2]",
        "[]",
        "upload interrupted",
        '{"ip": "1.1',
        '{"ip": "x",}',
        "{'ip': 'x'}",
    ),
    *(
        '{"ip": "x"} tail',
        '{"ip": "x"}{"ip": "y"}',
        '{"ip": "x"}, {"ip": "y"}',
        '{"ip": "x"}]',
        '{"ip": NaN}',
    ),
    *(
        '{"ip": 01}',
        '{"ip": 1.}',
        '{"ip": 01.5}',
        "{1.5: 2}",
        '{"ip": "a\tb"}',
        '{"ip": "\\x"}',
        '{"ip": "x"} // note',
    ),
]
PAYLOADS = [
    "{}",
    ' {"ip": "10.0.0.1", "email_address": "maribel@postbox.example", "nested": {"ip": "10.0.0.2"}} ',
    '{"ip": 1.50, "email_address": ["a@b.example"], "price": 7.0, "huge": 1e400, "tiny": [0.10, -2E-3]}',
    '{"ip": "1.2.3.4", "ip": null, "a": 1, "a": "last", "\\u0062": true, "": {"k": 1, "k": 2}, "A": [[]]}',
    '{"\\u0069p": "9.9.9.9", "email_address": true, "note": "say \\"x\\": 1.5, \\\\", "big": '
    + "9" * 45
    + "}",
    json.dumps(
        {f"field {index}": index for index in range(40)}
        | {"ip": "::1", "email_address": "\N{RING}ab@x"}
    ),
    '{"nested": {"ip": "10.0.0.2"}, "email_address" :"bo@y.example", "_end": 0, "_broken": 1}',
    '{"note": "ip", "ip": "10.0.0.3", "email_address": "q\\"uote@x.example"}',
    '{"ip": {"v4": "10.0.0.4"}}',
    "",
    *NON_OBJECT_LINES,
]
AMOUNTS = [
    *(
        "2",
        "2.7",
        "-3.9",
        '"2.7"',
        '""',
        '" 3 "',
        '"1e1"',
        "1E2",
        '".5"',
        '"5."',
        '"+4"',
        '"nan"',
        '"two"',
        "true",
    ),
    *(
        "false",
        '"true"',
        "null",
        "[1]",
        "{}",
        '"Infinity"',
        '" -INF"',
        "9223372036854775807",
        "9223372036854775808",
    ),
    *(
        "-9223372036854775808",
        "9007199254740993.5",
        "1e19",
        '"1e999"',
        "1e-999",
        '"0x10"',
        '"1d"',
    ),
]
FIELDS = [
    *(
        f'"cart_products": [{{"product_id": 7, "amount": {amount}, "price": 249.50}}]'
        for amount in AMOUNTS
    ),
    *(
        f'"time_stamp": {time}'
        for time in (
            "-5",
            '"-5"',
            '"0012"',
            '"12 "',
            "1.5",
            "true",
            "9" * 19,
            "null",
            "[]",
        )
    ),
    *(
        f'"order_id": {text}'
        for text in (
            "7.0",
            "1e3",
            "12345678.50",
            "9" * 30,
            "9" * 45,
            "true",
            '"true"',
            '"{}"',
        )
    ),
    *(
        f'"option": {options}'
        for options in (
            "null",
            "[]",
            "{}",
            '"[]"',
            "[null]",
            '[7, {"option_id": 11}, [], "{}"]',
        )
    ),
    '"cart_products": [{"option": [{"value_id": false}]}, {}, {"option": null}]',
    '"cart_products": ["gift wrap", {"option": ""}]',
    '"cart_products": [{"option": [3]}]',
    '"cart_products": [{"price": "1"}, ""], "option": [{"value_id": 1}, null]',
    '"option": [[{"value_id": 1}]], "_end": 0, "_broken": true',
    '"ip" : "[1]", "order_id":"\\u00017\\u0001", "store_id": "\\u005b", "resolution": ": 5", "local_time": "a\\": 1"',
    '"ip": "first", "ip": "last", "IP": "other", "unknown": {"deep": [1.0]}',
    '"user_agent": "caf\\u00e9 \\ud83d\\udc8d \N{RING} \\"q\\" \\\\ \\n \N{LINE SEPARATOR}"',
]


def generate_tables():
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    return {
        "raw_event": _generate_events(rng),
        "raw_ip_location": [
            {"ip": rng.choice(IP_ADDRESSES[:9]), **_random_location(rng)}
            for _ in range(14)
        ]
        + [{"ip": "failed lookup"}],
        "raw_product": [_random_crawled_product(rng) for _ in range(20)] * 2,
        "ip_ranges": _generate_ip_ranges(rng),
        "page_fetches": _generate_fetches(rng),
        "source_docs": _generate_documents(),
        "landing_lines": _generate_landing_lines(),
        "exchange_rate": [
            {"currency_code": code, "exchange_rate_to_usd": Decimal(rate)}
            for code, rate in (
                ("USD", "1"),
                ("CZK", "0.000000001"),
                ("", "999999.999999999"),
                (' a,"b"\n', "-0.5"),
            )
        ],
        "exchange_rate_monthly": [
            {
                "currency_code": code,
                "rate_month": month,
                "exchange_rate_to_usd": Decimal(rate),
            }
            for code, month, rate in (
                ("USD", date(2023, 12, 1), "1"),
                ("USD", date(2024, 1, 1), "1"),
                ("USD", date(2024, 2, 1), "1"),
                ("EUR", date(2023, 12, 1), "1.5"),
                ("EUR", date(2024, 2, 1), "1.087654321"),
                ("VND", date(2024, 1, 1), "0.000039"),
                ("XXX", date(2020, 4, 1), "-1"),
            )
        ],
    }


def _generate_events(rng):
    events = []
    for device_id in ["robot"] * 8 + IDS + ["d1", "d2", "d3", "d4"]:
        timestamp = NEW_YEAR_EPOCH + rng.randrange(-30, 30) * 86_400
        for _ in range(30):
            timestamp += rng.choice(GAPS)
            events.append(
                _random_event(rng, device_id, rng.choice([timestamp] * 30 + [None, -1]))
            )
    customer_chain = list(range(40))
    rng.shuffle(customer_chain)
    for step, customer in enumerate(customer_chain):
        events += [
            make_event(f"link{step}{d}", user_id_db=f"c{customer}", device_id=f"c{d}")
            for d in (step, step + 1)
        ]
    events += [
        make_checkout(f"bulk{size}", cart=[member(f"p{item}") for item in range(size)])
        for size in (8, 30, 700)
    ]
    return events + rng.choices(events, k=80)


def _random_event(rng, device_id, timestamp):
    def random_options():
        candidates = [
            None,
            {"option_label": "metal", "value_label": rng.choice(["gold", "", None])},
        ]
        return rng.choice([None, rng.choices(candidates, [1, 4], k=rng.randrange(4))])

    def random_cart_item():
        values = (
            rng.choice(pool) for pool in (PRODUCTS, QUANTITIES, PRICES, CURRENCY_LABELS)
        )
        return None if rng.random() < 0.03 else member(*values, random_options())

    event_date = datetime.fromtimestamp(max(timestamp or 0, 0), timezone.utc).date()
    return make_event(
        f"{rng.getrandbits(40):x}",
        rng.choice(EVENT_TYPES),
        timestamp,
        device_id=device_id,
        local_time=rng.choice(LOCAL_TIMES),
        ip=rng.choice(IP_ADDRESSES),
        user_agent=rng.choice([None, "Navigo/1", "Navigo/2"]),
        resolution=rng.choice([None, "", "390x844"]),
        user_id_db=rng.choice(IDS + ["9"] * 6),
        store_id=rng.choice(IDS[:6]),
        current_url=rng.choice(URLS),
        referrer_url=rng.choice(URLS),
        email_address=rng.choice(EMAILS),
        utm_source=rng.choice(CAMPAIGN_TAGS),
        utm_medium=rng.choice(CAMPAIGN_TAGS),
        product_id=rng.choice(PRODUCTS),
        viewing_product_id=rng.choice(PRODUCTS),
        order_id=rng.choice(IDS + ["7", "7.0", str(rng.random())]),
        option=random_options(),
        cart_products=(
            None
            if rng.random() < 0.1
            else [random_cart_item() for _ in range(rng.randrange(7))]
        ),
        payload_json=rng.choice(PAYLOADS),
        export_date=rng.choice(
            [event_date] * 4 + [max(event_date, rng.choice(EXPORT_DAYS))]
        ),
    )


def _random_location(rng):
    return {
        field: rng.choice([None, "", "-", "Vel", "Vel ", "Vel\t", 'a,"b"'])
        for field in ("country_code", "country_name", "region", "city")
    }


def _random_crawled_product(rng):
    return {
        "product_id": rng.choice(PRODUCTS),
        "product_name": rng.choice([None, "", "Ring", "Anklet"]),
        "url": rng.choice(URLS),
        "status_code": rng.choice([None, 200, 404]),
        "status": rng.choice([None, "success", "failed", "failed"]),
    }


def _generate_ip_ranges(rng):
    base = 10 << 24
    bounds = [
        (0, 0),
        (base + 1, base + 15),
        (base + 17, base + 256),
        (base + 257, 100 << 24),
        (201 << 24, 2**32 - 1),
    ]
    return [
        {
            "range_id": range_id,
            "start_num": start,
            "end_num": end,
            **_random_location(rng),
        }
        for range_id, (start, end) in enumerate(bounds)
    ]


def _generate_fetches(rng):
    pages = [
        None,
        "",
        "<p>no title</p>",
        "<h1>Ring</h1>",
        "<title>Anklet</title><h1",
        "<![oops",
    ]
    return [
        {
            "fetch_id": fetch_id,
            "product_id": rng.choice(
                PRODUCTS[1:18] + [f"q{index}" for index in range(40)]
            ),
            "url": rng.choice(URLS[1:]),
            "attempt": rng.choice([-1, 0, 0, 1, 1, 2, 3, 4]),
            "fetched_at": datetime(2024, 3, 1, tzinfo=timezone.utc),
            "status_code": rng.choice(
                [None, 200, 201, 301, 403, 404, 429, 500, 502, 503, 504]
            ),
            "final_url": rng.choice(URLS),
            "html": rng.choice(pages),
            "error": rng.choice([None, "", "timed out"]),
        }
        for fetch_id in range(400)
    ]


def _generate_documents():
    documents = [
        f'{{"_id": {{"$oid": "e{index}"}}, {field}}}'
        for index, field in enumerate(FIELDS)
    ]
    documents += [
        "{}",
        '{"_id": 17}',
        '{"_id": 2.50}',
        '{"_id": true}',
        '{"_id": "plain"}',
        '{"_id": {"x": 1}}',
        "",
    ]
    sale = {
        "collection": "checkout_success",
        "time_stamp": str(NEW_YEAR_EPOCH),
        "cart_products": [member(7, "2.7")],
    }
    documents += [
        json.dumps(sale),
        *[json.dumps({"_id": "sale", "order_id": 1, **sale})] * 2,
        *NON_OBJECT_LINES,
    ]
    return [
        {"doc_no": 3 * index - 5, "doc": document}
        for index, document in enumerate(documents)
    ]


def _generate_landing_lines():
    location_lines = [
        '{"ip": "10.0.0.1", "city": 7}',
        "",
        '{"ip": "x", "error": "not found"}',
    ]
    files = {
        "raw/event/a.jsonl.gz": [
            *(f"{{{field}}}" for field in FIELDS),
            '{"ip": {}}',
            '{"ip": []}',
            " \t",
            *NON_OBJECT_LINES,
        ],
        "raw/event/again/b [1]*:%41 é.jsonl.gz": ["{}", "{}"],
        "raw/event/_hidden//.jsonl.gz": ['{"event_id": "hidden"}'],
        "raw/event/blank.jsonl.gz": [NBSP],
        "raw/event/c.jsonl": ["{}"],
        "raw/Event/d.jsonl.gz": ["{}"],
        "../raw/event/e.jsonl.gz": ["junk"],
        "raw/ip_location/clean.jsonl.gz": location_lines,
        "raw/ip_location/values.txt": ["null", " 7 ", "[1]"],
        "raw/ip_location/at_the_limit.jsonl.gz": location_lines + ["id,name"] * 1_000,
        "raw/ip_location/over_the_limit.jsonl.gz": location_lines + ["id,name"] * 1_001,
        "raw/product/f.jsonl.gz": [
            '{"product_id": 7, "status_code": 200}',
            '{"status_code": "200"}',
        ],
        "raw/product/g.csv": NON_OBJECT_LINES,
    }
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
