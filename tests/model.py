"""In-memory reference model of the catalog that applies calls sequentially to verify batch jobs."""

from __future__ import annotations

from stowbook.sources.store import TableStore
from tests.helpers import assert_same_rows, read_table

FIELDS = {
    "photo": ["photo_id", "description", "photo_size"],
    "disk": ["disk_id", "company", "speed", "free_space", "cost_per_byte"],
    "ram": ["ram_id", "company", "ram_size"],
}
ZERO_ALLOWED_FIELDS = {"photo_size", "free_space"}


def is_valid_value(field: str, value) -> bool:
    if value is None:
        return False
    return isinstance(value, str) or value >= (0 if field in ZERO_ALLOWED_FIELDS else 1)


def read_ordered_calls(data_dir: str, *ops: str) -> list[dict]:
    calls_by_seq = {
        call["seq"]: call
        for call in read_table(data_dir, "write_calls")
        if call["op"] in ops
    }
    return [calls_by_seq[seq] for seq in sorted(calls_by_seq)]


class ReferenceModel:
    def __init__(self, data_dir: str):
        self.records = {
            entity: {
                row[f"{entity}_id"]: row for row in read_table(data_dir, f"{entity}s")
            }
            for entity in FIELDS
        }
        self.photos, self.disks = self.records["photo"], self.records["disk"]
        self.links = {
            entity: {
                (row[f"{entity}_id"], row["disk_id"])
                for row in read_table(data_dir, f"{entity}_on_disk")
                if row[f"{entity}_id"] in self.records[entity]
                and row["disk_id"] in self.disks
            }
            for entity in ("photo", "ram")
        }
        self.copies = self.links["photo"]

    def apply(self, call: dict) -> str:
        match call["op"].split("_"):
            case ["add", entity]:
                return self._insert(call, entity)
            case ["add", "disk", "and", "photo"]:
                return self._insert(call, "disk", "photo")
            case ["delete", entity]:
                return self._delete(entity, call[f"{entity}_id"])
            case ["add", entity, "to", "disk"]:
                return self._link(entity, call[f"{entity}_id"], call["disk_id"])
            case ["remove", entity, "from", "disk"]:
                return self._unlink(entity, call[f"{entity}_id"], call["disk_id"])
        raise ValueError(call["op"])

    def free_space(self, disk_id: int | None) -> int | None:
        return self.disks.get(disk_id, {}).get("free_space")

    def sizes_on(self, entity: str, disk_id: int) -> list[int]:
        records = self.records[entity]
        return [
            records[i][f"{entity}_size"]
            for i, disk in self.links[entity]
            if disk == disk_id
        ]

    def table(self, name: str) -> list[tuple]:
        if name.endswith("_on_disk"):
            return list(self.links[name.removesuffix("_on_disk")])
        return [
            tuple(row.values()) for row in self.records[name.removesuffix("s")].values()
        ]

    def assert_matches(self, store: TableStore, table_names: list[str]) -> None:
        for name in table_names:
            assert_same_rows(store.read(name), self.table(name))

    def _insert(self, call: dict, *entities: str) -> str:
        if not all(
            is_valid_value(f, call[f]) for entity in entities for f in FIELDS[entity]
        ):
            return "BAD_PARAMS"
        if any(call[f"{entity}_id"] in self.records[entity] for entity in entities):
            return "ALREADY_EXISTS"
        for entity in entities:
            self.records[entity][call[f"{entity}_id"]] = {
                f: call[f] for f in FIELDS[entity]
            }
        return "OK"

    def _delete(self, entity: str, record_id: int | None) -> str:
        if record_id not in self.records[entity]:
            return "NOT_EXISTS"
        for linked_entity, links in self.links.items():
            for item_id, disk_id in list(links):
                if (entity, record_id) in [(linked_entity, item_id), ("disk", disk_id)]:
                    self._unlink(linked_entity, item_id, disk_id)
        del self.records[entity][record_id]
        return "OK"

    def _link(self, entity: str, item_id: int | None, disk_id: int | None) -> str:
        if item_id is None or disk_id is None:
            return "BAD_PARAMS"
        if item_id not in self.records[entity] or disk_id not in self.disks:
            return "NOT_EXISTS"
        if (item_id, disk_id) in self.links[entity]:
            return "ALREADY_EXISTS"
        size = self.records[entity][item_id].get("photo_size", 0)
        if size > self.free_space(disk_id):
            return "BAD_PARAMS"
        self.links[entity].add((item_id, disk_id))
        self.disks[disk_id]["free_space"] -= size
        return "OK"

    def _unlink(self, entity: str, item_id: int | None, disk_id: int | None) -> str:
        if (item_id, disk_id) not in self.links[entity]:
            return "NOT_EXISTS"
        self.links[entity].remove((item_id, disk_id))
        self.disks[disk_id]["free_space"] += self.records[entity][item_id].get(
            "photo_size", 0
        )
        return "OK"
