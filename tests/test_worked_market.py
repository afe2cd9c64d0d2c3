"""Test market reports against hand-calculated results."""

from decimal import Decimal

from tests.compare import assert_rows
from tests.rows import listing

CATALOG = [
    (1, "Lada", "Niva", 2_000_000),
    (2, "Lada", "Niva Travel", None),
    (3, "Škoda", "X", 1),
]
REGIONS = [("Казань", "volga"), ("Самара", "volga"), ("Тула", "centre")]


def make_listings_with_titles(*titles):
    return [listing(i, title=title) for i, title in enumerate(titles, 1)]


def test_catalog_title_match_selects_longest_prefix(plan):
    decomposed_title = "S\N{COMBINING CARON}koda X"
    ods = make_listings_with_titles(
        " LADA,niva\ttravel 2020", "Lada Niva Traveller", decomposed_title, "Lada Nivas"
    )
    matches_df = plan("catalog_title_match", ods_listings=ods, car_catalog=CATALOG)
    assert_rows(
        matches_df.select("id", "model_id"), [(1, 2), (2, 1), (3, 3), (4, None)]
    )


def test_fuzzy_title_match_allows_edit_distance_up_to_two(plan):
    ods = make_listings_with_titles(
        "Lada Niva, 2020", "Lada Nva", " LADA NVA ,", "Lada Nvia", "Lodo Nivo", ", 2020"
    )
    assert_rows(
        plan("fuzzy_title_match", ods_listings=ods, car_catalog=CATALOG),
        [("lada nva", 2, 1, 1), ("lada nvia", 1, 1, 2), ("lodo nivo", 1, None, None)],
    )


def test_cheapest_per_model_computes_stats_over_all_model_listings(plan):
    ods = [listing(i, price) for i, price in enumerate([20] * 10 + [9], 1)]
    cheapest_df = plan(
        "cheapest_per_model", ods_listings=[*ods, listing(12, model=None)]
    )
    assert_rows(
        cheapest_df.select(
            "id", "price_rank", "price_percentile", "deviation_from_avg"
        ),
        [
            (11, 1, 0.0, -10.0),
            *[(i, 2, 0.1, 1.0) for i in range(1, 10)],
            (12, 1, 0.0, 0.0),
        ],
    )


def test_price_guide_interpolates_percentiles_and_compares_with_next_model_year(plan):
    ods = [
        listing(1, 100),
        listing(2, 200),
        listing(3, 400),
        listing(4, 250, year=2021),
    ]
    assert_rows(
        plan("price_guide", ods_listings=ods).drop("brand", "model"),
        [
            (2020, 3, 120.0, 150.0, 200.0, 300.0, 360.0, 0.8),
            (2021, 1, *[250.0] * 5, None),
        ],
    )


def test_region_rollup_groups_by_canonical_city_name(plan):
    offers = [(10, " казань"), (20, "Казань"), (60, "Самара"), (70, "Атлантида")]
    ods = [listing(i, price, city=city) for i, (price, city) in enumerate(offers)]
    assert_rows(
        plan("region_rollup", ods_listings=ods, city_regions=REGIONS),
        [
            ("city", "volga", "Казань", 2, 15, 15, 50),
            ("city", "volga", "Самара", 1, 60, 60, 25),
            ("city", None, None, 1, 70, 70, 25),
            ("region", "volga", None, 3, 30, 20, 75),
            ("region", None, None, 1, 70, 70, 25),
            ("total", None, None, 4, 40, 40, 100),
        ],
    )


def test_seller_premium_uses_only_segments_with_multiple_seller_types(plan):
    offers = [
        (120, "dealer", 2020),
        (100, "dealer", 2020),
        (80, "owner", 2020),
        (1, "", 2020),
    ]
    offers += [(900, "dealer", 2024)]
    ods = [
        listing(price, price, seller_type=seller, year=year)
        for price, seller, year in offers
    ]
    expected = [("dealer", 2, 1, 110.0, 100.0, 1.1), ("owner", 1, 1, 80.0, 100.0, 0.8)]
    assert_rows(plan("seller_premium", ods_listings=ods), expected)


def test_price_band_lower_bound_is_inclusive(plan):
    ods = [listing(1, "249999.99"), listing(2, 250_000), listing(3, 10_000_000)]
    one_third = Decimal("33.33")
    two_thirds = Decimal("66.67")
    empty_bands = [(band * 250_000, 0, 0, two_thirds) for band in range(2, 39)]
    assert_rows(
        plan("price_histogram", ods_listings=ods).drop("seller_type"),
        [
            (0, 1, one_third, one_third),
            (250_000, 1, one_third, two_thirds),
            *empty_bands,
            (9_750_000, 1, one_third, 100),
        ],
    )


def test_best_value_frontier_keeps_only_pareto_optimal_listings(plan):
    pareto_optimal = [
        (100, 50, 2020),
        (100, 50, 2020),
        (90, 60, 2020),
        (500, 90, 2021),
        (110, 40, 2019),
    ]
    dominated = [(100, 50, 2019), (100, 51, 2020), (101, 50, 2020)]
    ods = [
        listing(i, price, mileage_km=mileage, year=year)
        for i, (price, mileage, year) in enumerate(pareto_optimal + dominated)
    ]
    assert_rows(
        plan("best_value_frontier", ods_listings=ods).select("id"), zip(range(5))
    )


def test_comparables_are_the_five_nearest_by_mileage(plan):
    mileages = {1: 100, 2: 110, 3: 90, 4: 130, 5: 60, 6: 150, 7: 50}
    ods = [listing(i, 10 * i, mileage_km=mileage) for i, mileage in mileages.items()]
    valuations_df = plan(
        "comparable_listings", ods_listings=[*ods, listing(8, 5, year=1999)]
    )
    assert_rows(
        valuations_df.filter("id IN (1, 8)"),
        [(1, 10, 5, 2, 40, -30), (8, 5, 0, None, None, None)],
    )


def test_rule_based_valuation_applies_lower_bounds_and_default_price(plan):
    ods = [
        listing(1),
        listing(2, title="Lada Niva Travel", year=2024),
        listing(3, year=2000),
    ]
    assert_rows(
        plan("rule_based_valuation", ods_listings=ods, car_catalog=CATALOG),
        [
            (1, 2_000_000, 1_350_000, -350_000, 60_000, -10_000),
            (2, 2_500_000, 2_450_000, -1_450_000, 5_000, 45_000),
            (3, 2_000_000, 800_000, 200_000, 360_000, -310_000),
        ],
    )


def test_search_coverage_reports_result_shortfall(plan):
    ods = [listing(1, 10), listing(2, 30, year=2018), listing(3, 80, city="Тула")]
    searches = [
        (1, "lada", "NIVA", None, None, None, 2),
        (2, "Lada", "Niva", "volga", 2019, None, 5),
        (3, "Kia", "Rio", None, None, None, None),
    ]
    coverage_df = plan(
        "search_coverage",
        ods_listings=ods,
        saved_searches=searches,
        city_regions=REGIONS,
    )
    assert_rows(
        coverage_df, [(1, 3, 10, 40, 0), (2, 1, 10, 10, 4), (3, 0, None, None, 50)]
    )


def test_regional_price_gaps_require_three_listings_per_region(plan):
    prices = {"Казань": [10, 20], "Самара": [90], "Тула": [30, 50, 60], "Сочи": [1, 2]}
    ods = [
        listing(price, price, city=city) for city in prices for price in prices[city]
    ]
    gaps_df = plan(
        "regional_price_gaps",
        ods_listings=ods,
        city_regions=[*REGIONS, ("Сочи", "south")],
    )
    assert_rows(gaps_df, [("Lada", "Niva,", 2020, 2, "volga", 20, "centre", 50, 30)])


def test_placeholder_price_is_not_flagged_as_typo(plan):
    typical_prices = {2020: 1_000_000, 2021: 3_000_000, 2022: 4_000_000}
    ods = [
        listing(year * 10 + i, typical_prices[year], year=year)
        for year in typical_prices
        for i in range(5)
    ]
    ods += [listing(year, 111_111, year=year) for year in typical_prices] + [
        listing(1, 105_000)
    ]
    typos_df = plan("price_typos", ods_listings=ods).select(
        "id", "typo", "suggested_price"
    )
    assert_rows(typos_df, [(1, "missing_digit", 1_050_000)])


def test_curation_deduplicates_before_outlier_detection(plan):
    originals = [listing(i, 100, mileage_km=1000 * i) for i in range(1, 7)]
    duplicates = [
        listing(7, 104, mileage_km=1050, title="LADA NIVA"),
        listing(8, 108, mileage_km=1150),
    ]
    other_listings = [
        listing(9, 900),
        listing(10, title="Unknown"),
        listing(11, title="Lada Niva Travel"),
    ]
    assert_rows(
        plan(
            "curate_market",
            ods_listings=originals + duplicates + other_listings,
            car_catalog=CATALOG,
        ),
        [
            (1, "Lada", "Niva", 9, 2, 1, 6, 100, 100, 100, 100, 3500),
            (2, "Lada", "Niva Travel", 1, 0, 0, 1, *[1_000_000] * 4, 50_000),
            (None, None, None, 1, 0, 0, 0, *[None] * 5),
        ],
    )
