"""Small synthetic input tables that cover edge cases."""

import random
from datetime import datetime, timedelta
from pathlib import Path

from shelfcast import schema
from tests.support import make_sale, make_sales_rows, write_table

SHOPS = [-3, 0, 5, 40_000, 2**33]
CLOSED_SHOP, NEW_SHOP, EVEN_SHOP = 77, 78, 79
ITEMS = [-(2**34), -1, 0, *range(3, 40, 4), 2**35]
BEST_SELLER, UNSOLD_ITEM = 7, 1000
EMPTY_PERIODS = (0, 9, 29)

# Deliberately malformed or unusual date strings.
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " 1.2.2014",
        "1.2.2014 ",
        "1.2.2014\n",
        "31.02.2014",
        "29.02.2013",
        "29.02.1500",
    ),
    *(
        "00.00.0000",
        "1.1.0000",
        "2014-02-01",
        "1/2/2014",
        "1.2.14",
        "001.2.2014",
        "١.٢.٢٠١٤",
    ),
    *("29.02.2012", "1.1.2016", "10.10.1582", "3.4.2014", "03.04.2014"),
]

EDGE_CASE_NAMES = [
    'NUL \0" before a quote',
    *(
        None,
        "",
        " ",
        "  outer spaces ",
        'a "quoted", name',
        "back\\slash\\",
        '\\"',
        '""',
        "#hash",
    ),
    *(
        "line\nfeed",
        "ends\n",
        "both\r\nkinds",
        "lone\rreturn",
        "null",
        "Жёлтый 🎁 箱",
        "x" * 30_000,
    ),
]

_HEADER = "date,date_block_num,shop_id,item_id,item_price,item_cnt_day"
# Input CSV files with deliberately malformed lines, keyed by file name.
DELIVERIES = {
    "plain.csv": [
        *(
            _HEADER,
            "2.1.2013,0,1,2,3.50,1",
            "2.1.2013,0,1,2,3.50,1",
            "",
            "\r",
            " ",
            _HEADER,
            _HEADER,
        ),
        *(
            "02.01.2013,-0,007,-2,,NaN",
            "31.02.2013,x,1,2,3,1",
            "2.1.2013,0,1,2,3",
            "a,b,c,d,e,f,",
        ),
        *(
            "2.1.2013,2147483648,1,2,3,1",
            "2.1.2013,0,9223372036854775807,2,3,1",
            "2.1.2013,0,,2,3,1",
        ),
        *(
            "2.1.2013,0,9223372036854775808,2,3,1",
            "2.1.2013,0,1,2,1e3,1",
            "2.1.2013,0,1,2,.5,1",
        ),
        *(
            "2.1.2013,0,1,2,5.,1",
            "2.1.2013,0,+1,2,5,1",
            "2.1.2013,0,1,2,5, 1",
            "2.1.2013,0,1,2,nan,1",
        ),
        *(
            '2.1.2013,0,1,2,"3,5",1',
            '"2.1.2013,0,1,2,3,1',
            '"2.1.2013"x,0,1,2,3,1',
            '2.1.2013,0,1,2,3",1',
        ),
        *(
            '"3.1.2013","0","1","2","","-1.5"',
            "\ufeff4.1.2013,0,1,2,3,1\r",
            "2.1.2013,0,1,2,3,1\r\r",
        ),
    ],
    "_a b/c+%20:ü.csv": [
        '\ufeff"item_id",note,date,shop_id,item_cnt_day,item_price,date_block_num,note\r',
        '4,"say ""hi"", twice",5.6.2014,3,2,10,17,\r',
        '4,"' + 'long "" text, ' * 5000 + '",6.6.2014,3,2,10,17,x\ry\r',
        "99999999999999999999,,5.6.2014,3,2,10,17,\r",
    ],
    "lacks_price.csv": [
        "date,date_block_num,shop_id,item_id,item_cnt_day",
        "2.1.2013,0,1,2,1",
        '"',
    ],
    "twice.csv": [f"{_HEADER},shop_id", "2.1.2013,0,1,2,3,1,1"],
    "capitals.csv": [_HEADER.title(), "2.1.2013,0,1,2,3,1"],
    "broken_header.csv": [f'"{_HEADER}', "2.1.2013,0,1,2,3,1"],
    "empty_header.csv": ["", _HEADER, "", "2.1.2013,0,1,2,3,1"],
    "only_header.csv": [_HEADER],
    "": [""],
}


def make_edge_case_sales() -> list[dict]:
    rng = random.Random(1)
    rows = []
    for _ in range(1500):
        period = rng.choice([p for p in range(34) if p not in EMPTY_PERIODS])
        item_id = (
            BEST_SELLER if rng.random() < 1 / 3 else rng.choice(ITEMS[period % 3 :])
        )
        count = rng.choice([1, 1, 1, 1, 2, 3, 0, -1, 0.5, 2.5, 25, 400, None])
        price = rng.choice([99.9, 100, 120.25, 150, 0, -1, 15_000, 0.1, None])
        sale_date = datetime(2013 + period // 12, period % 12 + 1, rng.randint(1, 28))
        rows.append(
            make_sale(
                period,
                rng.choice([*SHOPS, CLOSED_SHOP]),
                item_id,
                count,
                item_price=price,
            )
            | {"sale_date": f"{sale_date.day}.{sale_date.month:02d}.{sale_date.year}"}
            | {
                "loaded_at": sale_date
                + timedelta(days=rng.choice([1, 1, 1, 7, 8, -2, 200]), hours=23)
            }
        )
    rows += [make_sale(15, 5, 11, sale_date=date_str) for date_str in EDGE_CASE_DATES]
    rows += [
        make_sale(33, EVEN_SHOP, 11, 4),
        make_sale(33, EVEN_SHOP, 15, -4),
        make_sale(22, EVEN_SHOP, 11, -2),
    ]
    rows += [
        make_sale(31, 0, 500, None, item_price=None),
        make_sale(33, 5, 501, 3),
        make_sale(20, 5, 502, 2),
    ]
    rows += [
        make_sale(21, 5, 503, 6),
        make_sale(5, EVEN_SHOP, 504, 2, loaded_at=datetime(2015, 10, 1)),
    ]
    rows += [make_sale(30, 0, BEST_SELLER, None, sale_date=None)] * 40 + rows[:60]
    return [row | {"row_id": 2**40 - 3 * index} for index, row in enumerate(rows)]


def write_edge_case_tables(data_dir: Path) -> None:
    sales = make_edge_case_sales()
    write_table(data_dir, schema.SALES, make_sales_rows(sales))

    flagged_fields = [
        "item_price",
        "item_cnt_day",
        "item_price",
        "item_cnt_day",
        "Item_Price",
        "x",
        None,
    ]
    flags = [
        (row["row_id"], flagged_fields[n % 7], None)
        for n, row in enumerate(sales[::5] + sales[::15])
    ]
    write_table(
        data_dir, schema.FLAGS, [*flags, *flags[:9], (1, "item_price", "no such row")]
    )

    category_ids = [3, 3, 3, 3, 0, 83, 84, 85, 86, 87, None, 999, 2**36]
    item_ids = [*ITEMS[1:], UNSOLD_ITEM, 500, 2000, 2001, 2002]
    write_table(
        data_dir, schema.ITEMS, zip(item_ids, EDGE_CASE_NAMES, category_ids * 2)
    )
    extra_categories = {
        87: None,
        84: "zebra",
        85: "Zebra",
        86: "Access",
        88: "zebra ",
        2**36: "🎁",
        -1: "ｚ",
    }
    write_table(
        data_dir,
        schema.CATEGORIES,
        [*extra_categories.items(), (3, None), (0, "a"), (83, "b"), (30, "c")],
    )
    write_table(
        data_dir, schema.SHOPS, zip([*SHOPS[1:], NEW_SHOP], EDGE_CASE_NAMES[3:])
    )

    pairs = [
        (s, i)
        for s in (*SHOPS, NEW_SHOP, EVEN_SHOP)
        for i in (*ITEMS[:-3], 501, UNSOLD_ITEM)
    ]
    targets = [(2**32 - 7 * n**4, *pair) for n, pair in enumerate(pairs + pairs[3:7])]
    write_table(data_dir, schema.TARGETS, targets)
    write_table(
        data_dir, schema.TEMPLATE, [(row[0], 0.5) for row in targets[2:]] + [(-5, None)]
    )

    line_rows = [
        (name, n, text)
        for name, lines in DELIVERIES.items()
        for n, text in enumerate(lines, 1)
    ]
    write_table(
        data_dir, schema.FILE_LINES, [*line_rows[::-1], ("headless.csv", 4, _HEADER)]
    )
