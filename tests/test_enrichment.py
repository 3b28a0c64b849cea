"""Tests for page title extraction, crawl results and IP geolocation. All pages are synthetic."""

import csv
import json
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import (
    Stopped,
    assert_same_rows,
    run_sql_definition,
    make_event,
    make_input_df,
    stopping_at,
    table_rows,
)
from tests.html_tree import title_of
from tillstar.enrichment import addresses, crawl, queries, work_list
from tillstar.functions.html_titles import find_title
from tillstar.plans.product_names import ProductEnrichment
from tillstar.plans.queries import enrich_products_end_to_end
from tillstar.sources.inputs import read_events, read_input
from tillstar.sources.schemas import PRODUCT_SCHEMA
from tillstar.sources.table import Table

PAGES = {
    "<title>T</title><h1>H</h1><meta name=title content=M><META PROPERTY='og:title' CONTENT=' A &amp; B '>": (
        "A & B",
        1,
    ),
    '<meta property="OG:Title" content=X><meta property="og:title" content=" "><meta name=title content=M>': (
        "M",
        2,
    ),
    '<div class="page-title-wrapper"><p class=page-title>A<br>B</p><small>C</small></div>D': (
        "A B C",
        3,
    ),
    "<h1>H</h1><a class='product-name-small'><img src=x>A<!-- x -->B</a><b class=product-name>C</b>": (
        "A B C",
        4,
    ),
    "<h1>A&nbsp;\n&#8470; 1 < 2</h1><p>x</p><H1>B</H1>": (
        "A \N{NUMERO SIGN} 1 < 2 B",
        5,
    ),
    '<h1> <span></span> </h1><i itemprop="brand name">x</i><i itemprop=name><b>A</b>B</i>': (
        "A B",
        6,
    ),
    '<title>T</title><script>"<h1>x</h1>"</script><!-- <h1>x</h1> -->': ("T", 7),
    "<div><h1>ends with its parent</div>x": ("ends with its parent", 5),
    "<h1>stray</b>end tag</h1>": ("stray end tag", 5),
    "<h1>ends with the page &amp": ("ends with the page &", 5),
    '<h1>cut short<span class="x': ("cut short", 5),
    "<title>T</title><!-- never closed <h1>x</h1>": ("T", 7),
    "<![oops]><h1>A</h1>": ("A", 5),
    "<img class=page-title>x<h1 class=Page-Title>A</h1>": ("A", 5),
    "<div>" * 20_000 + "<h1>deep</h1>": ("deep", 5),
    "<h1>A<a href=/b/>B</a><i class=page-title />C</h1>D": ("A B C", 5),
    '<meta content="a > b" property=og:title><meta property="og:title" content="cut': (
        "a > b",
        1,
    ),
    "<h1>&#" + "1" * 5_000 + ";": ("&#" + "1" * 5_000 + ";", 5),
    "<a " * 50_000: (None, None),
    "<p>none</p>": (None, None),
    "": (None, None),
    None: (None, None),
}


def slug(url):
    path = url.split("?")[0].split("#")[0]
    path = path.split("://", 1)[1].partition("/")[2] if "://" in path else path
    segment = path.rstrip("/").rpartition("/")[2]
    if segment.lower().endswith((".html", ".htm")):
        segment = segment.rpartition(".")[0]
    return " ".join(segment.replace("-", " ").replace("_", " ").split()).title() or None


def expected_crawl_result(fetch):
    code = fetch["status_code"]
    if code in (200, 201):
        name = title_of(fetch["html"])[0] or slug(fetch["final_url"] or fetch["url"])
        status, reason = ("success", None) if name else ("failed", "title_not_found")
    elif code is None:
        status = "failed"
        name = slug(fetch["url"])
        reason = fetch["error"]
    else:
        status = "failed"
        name = None
        reason = f"status_{code}"
    return dict(
        zip(
            crawl.RESULT_COLUMNS,
            (status, name, fetch["url"], fetch["final_url"], code, reason),
        )
    )


def replay_crawler(data_dir):
    """Simulate a sequential crawler and return its initial and retry results by product ID."""
    attempts_by_product = defaultdict(dict)
    for fetch in sorted(
        table_rows(data_dir, "page_fetches"), key=lambda row: row["fetch_id"]
    ):
        attempts_by_product[fetch["product_id"]].setdefault(fetch["attempt"], fetch)
    initial = {
        product: expected_crawl_result(attempts[0])
        for product, attempts in attempts_by_product.items()
        if 0 in attempts
    }
    retried = {}
    for product in (
        product for product, result in initial.items() if result["status"] == "failed"
    ):
        for fetch in (
            attempts_by_product[product][attempt]
            for attempt in (1, 2, 3)
            if attempt in attempts_by_product[product]
        ):
            retried[product] = {
                "attempt": fetch["attempt"],
                **expected_crawl_result(fetch),
            }
            if retried[product]["status"] == "failed":
                retried[product]["product_name"] = slug(fetch["url"])
            if fetch["status_code"] not in (None, 403, 429, 500, 502, 503, 504):
                break
    return initial, retried


def list_data_files(table, pattern):
    return sorted(
        file for folder in table.folders() for file in Path(folder).rglob(pattern)
    )


def test_find_title_follows_rule_precedence():
    assert {page: find_title(page) for page in PAGES} == PAGES


def test_find_title_matches_element_tree_reference(large_sample_dir):
    pages = [row["html"] for row in table_rows(large_sample_dir, "page_fetches")]
    assert list(map(find_title, pages)) == list(map(title_of, pages))


def test_page_titles_extracts_title_for_every_fetch(spark, data_dir):
    expected = [
        (row["fetch_id"], *title_of(row["html"]))
        for row in table_rows(data_dir, "page_fetches")
    ]
    assert_same_rows(queries.page_titles(spark, data_dir), expected)


def test_crawl_and_retry_match_sequential_crawler(spark, data_dir):
    initial, retried = replay_crawler(data_dir)
    assert_same_rows(
        queries.crawl_product_names(spark, data_dir),
        [(key, *row.values()) for key, row in initial.items()],
    )
    assert_same_rows(
        queries.retry_failed_products(spark, data_dir),
        [(key, *row.values()) for key, row in retried.items()],
    )


def test_outcome_counts_cover_every_crawled_product_once(spark, awkward_dir):
    initial, retried = replay_crawler(awkward_dir)
    expected = Counter(
        ("retry" if key in retried else "crawl", row["status"])
        for key, row in (initial | retried).items()
    )
    counts_df = (
        queries.crawl_outcome_counts(spark, awkward_dir)
        .groupBy("stage", "status")
        .sum("products")
    )
    assert_same_rows(counts_df, [(*key, count) for key, count in expected.items()])


def test_enrichment_returns_latest_result_for_every_product(spark, data_dir):
    initial, retried = replay_crawler(data_dir)
    expected = []
    for row in run_sql_definition(data_dir, "merge_distinct_products"):
        product = row["product_id"].strip()
        stage = (
            "retry" if product in retried else "crawl" if product in initial else None
        )
        result = retried.get(product) or initial.get(product) or {"status": "pending"}
        expected.append(
            (
                row["product_id"],
                row["url"],
                stage,
                *map(result.get, ("status", "product_name", "reason")),
            )
        )
    assert_same_rows(enrich_products_end_to_end(spark, data_dir), expected)


def test_interrupted_crawl_resumes_without_reprocessing_products(
    spark, sample_dir, tmp_path, monkeypatch
):
    fetches_df = read_input(spark, sample_dir, "page_fetches")
    results = crawl.get_results_table(spark, str(tmp_path), "crawl")
    with stopping_at(
        monkeypatch, Table, "commit", lambda table, *_, **__: table.exists()
    ), pytest.raises(Stopped):
        crawl.crawl(fetches_df, results, batches=3)
    committed_count = results.read().count()
    products = replay_crawler(sample_dir)[0]

    counts = crawl.crawl(fetches_df, results, batches=2)

    assert 0 < committed_count < len(products)
    assert (
        counts["total"]
        == counts["success"] + counts["error"]
        == len(products) - committed_count
    )
    assert_same_rows(
        results.read().select("product_id"), [(product,) for product in products]
    )
    assert {file.parent.name for file in list_data_files(results, "*.json")} == {
        "status=success",
        "status=failed",
    }


def test_retry_requires_initial_crawl(spark, sample_dir, tmp_path):
    crawl_table, retry_table = (
        crawl.get_results_table(spark, str(tmp_path), stage)
        for stage in ("crawl", "retry")
    )
    with pytest.raises(FileNotFoundError):
        crawl.retry(
            read_input(spark, sample_dir, "page_fetches"), crawl_table, retry_table
        )


def test_enrichment_resumes_from_failed_stage(spark, sample_dir, tmp_path, monkeypatch):
    inputs = read_events(spark, sample_dir), read_input(
        spark, sample_dir, "page_fetches"
    )
    with stopping_at(monkeypatch, crawl, "retry"), pytest.raises(Stopped):
        ProductEnrichment(spark, str(tmp_path)).run(*inputs)

    enrichment = ProductEnrichment(spark, str(tmp_path))
    assert enrichment.run(*inputs) == ["retry", "publish"]
    assert enrichment.published.read().schema == PRODUCT_SCHEMA
    successful_ids = {
        row.product_id
        for row in enrichment.status().filter("status = 'success'").collect()
    }
    assert sorted(
        row.product_id for row in enrichment.published.read().collect()
    ) == sorted(successful_ids)


def test_merge_skips_blank_lines_and_fails_on_malformed_json(spark, tmp_path):
    extracts = work_list.get_extracts_table(spark, str(tmp_path))
    products = work_list.get_work_list_table(spark, str(tmp_path))
    views = [
        make_event(name, product_id="p", current_url=name) for name in ("b", "a", "a")
    ]
    counts = work_list.write_extracts(
        make_input_df(spark, "raw_event", views), extracts
    )
    assert counts == {
        **dict.fromkeys(work_list.PRODUCT_EVENTS, 0),
        "view_product_detail": 2,
    }

    folder = list_data_files(extracts, "*.json")[0].parent
    (folder / "blank.json").write_text("\n  \n")
    assert work_list.write_work_list(extracts, products) == {
        "rows_read": 2,
        "products": 1,
    }

    (folder / "broken.json").write_text('{"product_id": ')
    with pytest.raises(Exception, match="broken.json"):
        work_list.write_work_list(extracts, products)
    assert_same_rows(products.read(), [("p", "a", "view_product_detail")])


def test_ip_addresses_are_sorted_across_output_files(
    spark, sample_dir, tmp_path, as_if_large
):
    target = Table(spark, str(tmp_path), "json")
    counts = addresses.export_addresses(read_events(spark, sample_dir), target)

    events = table_rows(sample_dir, "raw_event")
    files = list_data_files(target, "part-*.json")
    written_ips = [
        json.loads(line)["ip"]
        for file in files
        for line in file.read_text().splitlines()
    ]
    assert len(files) > 1
    assert written_ips == sorted({row["ip"] for row in events if row["ip"]})
    assert counts == {"rows_scanned": len(events), "addresses": len(written_ips)}


def test_ip_lookup_fails_fast_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.map_ip_locations(spark, str(tmp_path))


def test_geolocated_ips_are_also_written_as_csv(spark, tmp_path):
    events_df = make_input_df(
        spark,
        "raw_event",
        [make_event(ip, ip=ip) for ip in ("0.0.0.5", "0.0.1.0", "::1")],
    )
    overlapping_ranges = [
        {
            "range_id": range_id,
            "start_num": 0,
            "end_num": 9,
            "city": f'Vel, "{range_id}"',
        }
        for range_id in (2, 1)
    ]
    json_table = Table(spark, f"{tmp_path}/all", "json")
    csv_table = Table(spark, f"{tmp_path}/located", "csv")

    counts = addresses.write_locations(
        events_df,
        make_input_df(spark, "ip_ranges", overlapping_ranges),
        json_table,
        csv_table,
    )

    assert counts == {"located": 1, "errors": 2}
    rows = [
        row
        for file in list_data_files(csv_table, "*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["ip"], row["city"]) for row in rows] == [("0.0.0.5", 'Vel, "1"')]
