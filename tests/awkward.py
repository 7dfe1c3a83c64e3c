"""Small synthetic tables that cover edge cases.

Ids are drawn from small pools, so they collide and get deleted and reinserted. The data is skewed:
one disk, one photo, one user and one upload each account for a large share of their table's rows.
The malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from stowbook.calls import WRITE_OPS
from stowbook.operators.questions import LIST_OPS, VALUE_OPS

MAX_INT, MAX_BIGINT = 2**31 - 1, 2**63 - 1
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "tree",
    "Tree",
    "tree ",
    "café",
    "café",
    "keeper's pick",
]
EDGE_CASE_TEXTS += ['a,"b"\t\\c\nd', "a/b=%2F", "\U0001f332", "￮", "long " * 900]
EDGE_CASE_SIZES = [
    0,
    0,
    1,
    5,
    10,
    10,
    15,
    16,
    17,
    30,
    60,
    99,
    100,
    10_000,
    65_536,
    MAX_INT,
]
EDGE_CASE_FREE_SPACES = [0, 0, 4, 10, 16, 35, 100, 100, 400, 65_535, MAX_INT]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "1.0",
    "1e2",
    "\t7",
    "7\n",
    "７",
    "--7",
    "+ 7",
    "7 kb",
    "-1",
    "0",
]
BAD_NUMBERS += [
    "-0",
    str(MAX_INT + 1),
    str(MAX_BIGINT + 1),
    str(-MAX_BIGINT - 1),
    "9" * 40,
]

# The two highest ids are indistinguishable when cast to double.
PHOTO_IDS = [*range(1, 119), MAX_BIGINT - 1, MAX_BIGINT]
DISK_IDS = [*range(1, 39), MAX_BIGINT - 1, MAX_BIGINT]
RAM_IDS = [*range(1, 20), MAX_BIGINT]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list]:
        pick = self.pick
        write_calls = self.redeliver(self.write_calls())
        return {
            "photos": [
                (i, pick(EDGE_CASE_TEXTS), pick(EDGE_CASE_SIZES)) for i in PHOTO_IDS
            ],
            "disks": [
                (
                    i,
                    pick(EDGE_CASE_TEXTS),
                    pick([1, 5, 40, 300]),
                    100 if i == 1 else pick(EDGE_CASE_FREE_SPACES),
                    price,
                )
                for i in DISK_IDS
                for price in [pick([1, 1, 2, 3, 50])]
            ],
            "rams": [
                (i, pick(EDGE_CASE_TEXTS[:4]), pick(EDGE_CASE_SIZES[2:]))
                for i in RAM_IDS
            ],
            "photo_on_disk": self.soil(self.copies()),
            "ram_on_disk": self.soil(
                [(pick(RAM_IDS), self.id_of(DISK_IDS)) for _ in range(50)]
            ),
            "app_users": [(i, pick(EDGE_CASE_TEXTS)) for i in range(-3, 9)],
            "write_calls": write_calls,
            "read_calls": self.redeliver(
                self.read_calls([call["seq"] for call in write_calls])
            ),
            "user_calls": self.redeliver(self.user_calls()),
            "raw_records": self.raw_records(),
            "id_changes": [self.id_change(change_no) for change_no in range(90)],
        }

    def id_of(self, existing_ids: list[int]) -> int | None:
        """Return a random id: the hot key, an existing id, a new id or an invalid one."""
        pools = [
            [1],
            existing_ids[:8] + existing_ids[-2:],
            existing_ids,
            range(200, 212),
            [None, 0, -1],
        ]
        return self.pick(self.random.choices(pools, [30, 25, 20, 20, 5])[0])

    def mostly(self, valid_values: list, invalid_values: list):
        return self.pick(
            valid_values if self.random.random() < 0.94 else invalid_values
        )

    def redeliver(self, rows: list) -> list:
        rows = rows + self.random.sample(rows, len(rows) // 10)
        return self.random.sample(rows, len(rows))

    def soil(self, links: list[tuple]) -> list[tuple]:
        invalid_links = [
            (None, 1),
            (1, None),
            (None, None),
            (200, 1),
            (1, 200),
            (201, 201),
            (201, 201),
        ]
        return self.redeliver(links + invalid_links)

    def copies(self) -> list[tuple]:
        sample = self.random.sample
        disk_pool = DISK_IDS[1:18] + DISK_IDS[-2:]
        hot_disk_links = [(photo, 1) for photo in PHOTO_IDS[:60]]
        hot_photo_links = [(1, disk) for disk in disk_pool]
        copy_counts = [1, 1, 1, 2, 2, 3, 4, 5, 7, 8, 9, 12]
        random_links = [
            (photo, disk)
            for photo in PHOTO_IDS[25:80] + PHOTO_IDS[-2:]
            for disk in sample(disk_pool, self.pick(copy_counts))
        ]
        chain_links = [
            (81 + step, 18 + step + offset) for step in range(7) for offset in (0, 1)
        ]
        mirror_links = [
            (photo, disk) for photo in range(90, 100) for disk in (27, 28, 29)
        ]
        partial_mirror_links = [(photo, 30) for photo in range(90, 99)] + [
            (90, 31),
            (100, 32),
            (101, 32),
        ]
        return (
            hot_disk_links
            + hot_photo_links
            + random_links
            + chain_links
            + mirror_links
            + partial_mirror_links
        )

    def write_calls(self) -> list[dict]:
        ops = [*WRITE_OPS, "ping", "ADD_PHOTO"] + [
            "add_photo",
            "add_disk",
            "add_ram",
        ] * 2
        ops += ["add_photo_to_disk"] * 9 + ["remove_photo_from_disk"] * 4
        ops += ["add_disk_and_photo", "add_ram_to_disk", "remove_ram_from_disk"] * 2
        start = datetime(2024, 3, 9)
        jitters = [timedelta(microseconds=n) for n in (-1, 0, 0, 1)]
        calls = [
            {
                "seq": seq,
                "sent_at": self.mostly(
                    [start + timedelta(hours=hours) + self.pick(jitters)], [None]
                ),
                "op": self.pick(ops),
                "photo_id": self.id_of(PHOTO_IDS),
                "description": self.mostly(EDGE_CASE_TEXTS, [None]),
                "photo_size": self.mostly(EDGE_CASE_SIZES, [None, -1]),
                "disk_id": self.id_of(DISK_IDS),
                "company": self.mostly(EDGE_CASE_TEXTS, [None]),
                "speed": self.mostly([1, 5], [None, 0]),
                "free_space": self.mostly(EDGE_CASE_FREE_SPACES, [None, -1]),
                "cost_per_byte": self.mostly([1, 2], [None, 0]),
                "ram_id": self.id_of(RAM_IDS),
                "ram_size": self.mostly(EDGE_CASE_SIZES[2:], [None, 0]),
            }
            for seq in range(-20, 2700, 3)
            for hours in [self.random.randrange(0, 400, 12)]
        ]
        base_call = {
            "op": "add_disk_and_photo",
            "description": "",
            "photo_size": 0,
            "company": "",
        }
        base_call |= {"speed": 1, "free_space": 0, "cost_per_byte": 1}
        chained_calls = [
            {
                **base_call,
                "seq": 3000 + n,
                "disk_id": 300 + n // 2,
                "photo_id": 300 + (n + 1) // 2,
            }
            for n in range(30)
        ]
        return calls + chained_calls

    def read_calls(self, seqs: list[int]) -> list[dict]:
        ops = [*VALUE_OPS, *LIST_OPS, "get_disk", "get_ram", "ping"] + ["get_photo"] * 6
        return [
            {
                "call_id": call_id,
                "op": self.pick(ops),
                "seen_seq": self.mostly(seqs, [None]),
                "photo_id": self.id_of(PHOTO_IDS),
                "disk_id": self.id_of(DISK_IDS),
                "ram_id": self.id_of(RAM_IDS),
                "description": self.mostly(EDGE_CASE_TEXTS, [None, "unseen"]),
                "num": self.pick([None, -1, 0, 1, 3, 5, 99]),
            }
            for call_id in range(400)
        ]

    def user_calls(self) -> list[tuple]:
        ops = ["add_user"] * 5 + ["delete_user"] * 4 + ["ping"]
        return [
            (
                seq,
                self.pick(ops),
                self.id_of([*range(-3, 9)]),
                self.mostly(EDGE_CASE_TEXTS, [None]),
                is_persistent,
            )
            for seq in range(200)
            for is_persistent in [self.pick([None, True, False])]
        ]

    def raw_records(self) -> list[tuple]:
        def random_numeric_string(values) -> str | None:
            template = self.pick(["{}", "{}", " {} ", "+{}", "0" * 25 + "{}"])
            return self.mostly([template.format(self.pick(values))], BAD_NUMBERS)

        rows = [
            (
                self.random.randrange(110),
                self.mostly(["photo", "disk", "ram"], [None, "Photo", "tape"]),
                random_numeric_string([1, MAX_BIGINT, *range(200, 230)]),
                *[self.mostly(EDGE_CASE_TEXTS, [None]) for _ in range(2)],
                *[random_numeric_string(EDGE_CASE_SIZES[1:]) for _ in range(4)],
            )
            for _ in range(240)
        ]
        for upload_id in (500, 501):
            rows += [
                (upload_id, "photo", str(i), "", None, "1") for i in range(1000, 1080)
            ]
        return [
            (record_no, *row)
            for record_no, row in enumerate(self.random.sample(rows, len(rows)))
        ]

    def id_change(self, change_no: int) -> tuple:
        ids = []
        for existing_ids in (PHOTO_IDS, DISK_IDS, RAM_IDS):
            ids += [
                self.id_of(existing_ids),
                self.pick([None, 0, 1, 2, *range(200, 210)]),
            ]
        return change_no, self.mostly(["photo", "disk", "ram"], ["Disk"]), *ids


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    return EdgeCaseGenerator(seed).tables()
