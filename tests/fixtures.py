"""Small hand-made event rows shared by the tests."""

from clickpulse.schema import EVENT_SCHEMA

# Made-up events in four arrival batches (batch 1 is empty), with the
# columns the reports read; the rest hold any valid value.
GOLDEN = [
    (0, "view", "computers.components.videocards", "msi"),
    (0, "view", "computers.notebook", "asus"),
    (0, "view", None, "samsung"),
    (0, "cart", "computers.notebook", "asus"),
    (2, "view", "electronics.telephone", "samsung"),
    (2, "view", "stationery", "hp"),
    (2, "purchase", "computers.notebook", "asus"),
    (2, "cart", "electronics.telephone", "samsung"),
    (2, "purchase", "electronics.audio", "sony"),
    (3, "remove_from_cart", "computers.notebook", "dell"),
]


def golden_events(spark):
    rows = [
        (f"2023-10-01 00:00:{i:02d} UTC", t, 1000 + i, 2190000000000000000 + i, c, b, 10.0 + i, 1700000000000000000 + i, f"s{i % 3}")
        for i, (_, t, c, b) in enumerate(GOLDEN)
    ]
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def golden_batches():
    """Rows of each arrival batch as event dicts, batch 1 empty."""
    out = {0: [], 1: [], 2: [], 3: []}
    for i, (b, t, c, brand) in enumerate(GOLDEN):
        out[b].append(
            {
                "event_time": f"2023-10-01 00:00:{i:02d} UTC",
                "event_type": t,
                "product_id": str(1000 + i),
                "category_id": str(2190000000000000000 + i),
                "category_code": c if c is not None else "",
                "brand": brand,
                "price": str(10.0 + i),
                "user_id": str(1700000000000000000 + i),
                "user_session": f"s{i % 3}",
            }
        )
    return out
