"""Generate a small edge-case dataset: hot keys, ties, nulls, chains and boundary values.

All names and malformed strings are synthetic test data.
"""

import csv
import io
import json
import random
import unicodedata
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from forecourt.schemas import FEED_FIELDS
from tests.rows import RUN_DATE, listing

CATALOG = [
    ("Lada", "Niva"),
    ("Lada", "Niva Travel"),
    ("LADA", "NIVA"),
    ("Lada", "Nova"),
    ("Škoda", "Yeti"),
    ("Land Rover", "Defender"),
    ("Тайга", "Й7"),
    ("Q", ""),
]
EDGE_CASE_NAMES = [
    "lada  niva",
    " Lada Niva",
    "Lada\N{NO-BREAK SPACE}Niva",
    "Lda Niva",
    "Ladda Nivaa",
    "Lada Neva",
    "Lxdx Nxva",
    "Lada Niva Traveller",
    unicodedata.normalize("NFD", "Škoda Yeti"),
    unicodedata.normalize("NFD", "Тайга Й7"),
    "Тайга\N{AUTOMOBILE}Й7",
    'Lada "Niva"\r\n17" \\',
    "Lada Niva\n\nnew",
    "Lada\rNiva",
    "Moskvich",
    "q",
    "x" * 50 + " " + "\N{AUTOMOBILE}" * 49,
]
CITIES = ["Казань", "Москва", "Тверь", "Омск"]
EDGE_CASE_CITIES = [None, "", " казань ", "МОСКВА", "г. Омск"]
SELLERS = ["Дилер", "Дилер", "Собственник", "Автопарк", "дилер ", "", None]
EDGE_CASE_NUMBERS = {
    "price": [
        *(
            None,
            "",
            " ",
            "None",
            "NaN",
            "-infinity",
            "3e28",
            "1,5",
            "1\N{NO-BREAK SPACE}000",
        ),
        *(
            "0",
            "0.004",
            "0.005",
            "-5",
            "1",
            "10000000",
            "9999999.995",
            ".5e6",
            "+7.",
            "\t9e5\n",
        ),
    ],
    "year": [None, "", "1989", "1990", "2024", "2025", " +2020 ", "2020.0", "２０２０"],
    "mileage": [None, "", "-1", "-0", "999999", "1000000", "45 000", "99999999999"],
}
EDGE_CASE_DATES = [None, "", "2024-02-30", "2024-3-5", "05.03.2024", "2024-03-05 "]


class _EdgeCaseGenerator(random.Random):
    def mostly(self, default, edge_cases: list, probability: float = 0.1):
        return self.choice(edge_cases) if self.random() < probability else default

    def car(self) -> dict:
        """Generate a car. A third share name, year and city, with clustered prices and mileages."""
        if self.random() < 1 / 3:
            name = "Lada Niva"
            year = 2020
            city = "Казань"
            mileage = 50_000 + self.choice(
                [0, 0, 0, 1, 100, 101, 201, self.randrange(3000)]
            )
        else:
            name = self.mostly(" ".join(self.choice(CATALOG)), EDGE_CASE_NAMES, 0.2)
            year = self.choice([1990, 2018, 2019, 2020, 2021, 2024])
            city = self.mostly(self.choice(CITIES), EDGE_CASE_CITIES)
            mileage = self.mostly(
                self.randrange(12) * 50 + (2024 - year) * 9000, [0, 999_999]
            )
        typical_price = self.choice(
            [1_000_000, 1_050_000, self.randrange(500_000, 1_600_000)]
        )
        price = self.mostly(
            typical_price,
            [0, 1, "1050000.01", "999999.99", 9_750_000, 10_000_000],
            0.06,
        )
        return {
            "title": self.mostly(f"{name}, {year}", [None, "", name, f"{name} {year}"]),
            "year": year,
            "price": Decimal(price),
            "mileage": mileage,
            "city": city,
            "seller_type": self.choice(SELLERS),
        }

    def as_text(self, car: dict, url: str, day: date) -> dict:
        fields = {"listing_id": self.mostly(url[1:], [None, "x"]), **car}
        for name, edge_cases in EDGE_CASE_NUMBERS.items():
            fields[name] = self.mostly(str(car[name]), edge_cases, 0.04)
        fields["url"] = self.mostly(
            url, [None, "", "blocked", "blocked", url.upper(), url + " "]
        )
        fields["parsing_date"] = self.mostly(day.isoformat(), EDGE_CASE_DATES, 0.02)
        fields["city"] = self.mostly(car["city"], ["я" * 101, "Омск" + " " * 120], 0.02)
        fields["title"] = self.mostly(
            car["title"], ["x" * 51, "Lada " + "y" * 51], 0.02
        )
        return fields

    def ods_row(self, index: int) -> dict:
        car = self.car()
        title = car["title"]
        brand, model = (None, None) if title is None else [*title.split(" "), ""][:2]
        return listing(
            index * 7 - 300,
            car.pop("price"),
            mileage_km=car.pop("mileage"),
            url=self.mostly(f"u{index}", [None]),
            parsing_date=self.mostly(date(2024, 5, 31), [None, date(2024, 6, 2)], 0.2),
            brand=brand,
            model=model,
            **car,
        )

    def staging_row(self, index: int, ods_rows: list[dict]) -> dict:
        car, url = self.car(), f"u{self.randrange(2 * len(ods_rows))}"
        if self.random() < 0.5:
            existing = self.choice(ods_rows)
            existing_car = {
                **existing,
                "price": existing["price_rub"],
                "mileage": existing["mileage_km"],
            }
            car = {
                name: self.mostly(existing_car[name], [value])
                for name, value in car.items()
            }
            url = existing["url"] or url
        fields = self.as_text(car, url, RUN_DATE)
        return {
            **fields,
            **{f"{name}_raw": fields[name] for name in EDGE_CASE_NUMBERS},
            "id": index**3 - 1000,
            "parsing_date": self.mostly(RUN_DATE, [None, date(2024, 5, 1)], 0.2),
            "raw_json": self.mostly(json.dumps(fields), [None, "{", "{}"]),
        }

    def sightings(self, index: int) -> list[tuple[date, dict]]:
        """Generate one car's observations, with a new URL for each relisting."""
        car, day, observations = (
            self.car(),
            date(2024, 3, 1) + timedelta(self.randrange(12)),
            [],
        )
        for relisting in range(self.choice([1, 1, 2, 6])):
            for _ in range(self.choice([1, 1, 2, 3, 8])):
                observations.append(
                    (day, self.as_text(car, f"u{index}-{relisting}", day))
                )
                day += timedelta(self.choice([0, 1, 1, 1, 1, 3, 4]))
                factor = Decimal(self.mostly("1", ["0.95", "0.96", "1.05"], 0.3))
                car["price"] = round(car["price"] * factor, 3)
                car["mileage"] += self.mostly(0, [-700, 40, 100, 101], 0.15)
            day += timedelta(self.mostly(0, [13, 14]))
        return [
            (day, fields)
            for day, fields in observations
            if day.month == 3 and day.day != 9
        ]

    def feed(self, cars: int) -> list[dict]:
        observations = [
            observation
            for index in range(cars)
            for observation in self.sightings(index)
        ]
        self.shuffle(observations)
        records = []
        for record_id, (day, fields) in enumerate(observations):
            received_date = day + timedelta(self.mostly(0, [1, 3, 4, 20]))
            received_at = datetime.combine(received_date, time(self.choice([0, 9, 23])))
            num_copies = self.mostly(1, [2, 5])
            records += [
                {**fields, "record_id": record_id, "received_at": received_at}
            ] * num_copies
        return records

    def csv_file(self) -> str:
        header = self.mostly(
            list(FEED_FIELDS), [[*FEED_FIELDS, "note"], list(FEED_FIELDS[1:])], 0.3
        )
        if self.random() < 0.3:
            self.shuffle(header)
        newline = self.choice(["\n", "\r\n"])
        quoting = self.mostly(csv.QUOTE_MINIMAL, [csv.QUOTE_ALL], 0.3)
        buffer = io.StringIO()
        writer = csv.writer(buffer, lineterminator=newline, quoting=quoting)
        writer.writerow(header)
        for _ in range(self.choice([0, 1, 3, 5, 40])):
            fields = self.as_text(self.car(), f"u{self.randrange(500)}", RUN_DATE)
            row = [fields.get(name, "a, b") for name in header]
            writer.writerow(self.mostly(row, [row[:4], [*row, "surplus"], [], [""]]))
        return self.mostly(
            buffer.getvalue(),
            ["", newline, buffer.getvalue().removesuffix(newline)],
            0.25,
        )

    def offer(self, index: int) -> dict:
        car = self.car()
        brand, model = self.mostly(
            self.choice(CATALOG), [(name, None) for name in EDGE_CASE_NAMES], 0.3
        )
        car["price"] = self.mostly(int(car["price"]), [None, -1])
        return {**car, "listing_id": index - 5, "brand": brand, "model": model}

    def search(self, search_id: int) -> dict:
        brand, model = self.mostly(
            ("lada", "niva"), [*CATALOG, ("Lada", None), ("No", "Car")], 0.6
        )
        return {
            "search_id": search_id,
            "brand": brand,
            "model": model,
            "region": self.choice([None, None, "volga", "centre", "nowhere", ""]),
            "min_year": self.choice([None, None, -5, 2019, 2020]),
            "max_year": self.choice([None, None, 2018, 2020, 2**31 - 1]),
            "listings_count": self.choice([None, -1, 0, 1, 3, 300]),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    ods_rows = [generator.ods_row(index) for index in range(800)]
    offers = [generator.offer(index) for index in range(300)]
    return {
        "ods_listings": ods_rows,
        "staging_listings": [
            generator.staging_row(index, ods_rows) for index in range(700)
        ],
        "listing_feed": generator.feed(cars=250),
        "feed_files": [(index * 3 - 20, generator.csv_file()) for index in range(60)],
        "source_offers": offers + offers[:1] * 150,
        "saved_searches": [generator.search(index) for index in range(80)],
        "car_catalog": [
            (
                20 - i,
                brand,
                model,
                generator.mostly(2_000_000 + i * 100_000, [None], 0.3),
            )
            for i, (brand, model) in enumerate(CATALOG)
        ],
        "city_regions": [
            ("Казань", "volga"),
            ("Москва", "centre"),
            ("МОСКВА", "capital"),
            ("Тверь", "centre"),
        ],
    }
