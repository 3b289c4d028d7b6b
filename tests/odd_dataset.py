"""A small synthetic dataset in which almost every field can be missing, null, empty or duplicated."""

import json
import random
import shutil
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import make_date_parts

_START = datetime(2025, 2, 1, tzinfo=UTC)
_WORK_IDS = ["", "w1", "W𝛼", "Wａ", *(f"W{number}" for number in range(110))]
_DOIS = [
    "",
    "no-slash",
    "10.1/A",
    " 10.1/a",
    *(f"10.{digit}/{letter}" for digit in "123" for letter in "abcdefghijkl"),
]
_TITLES = [
    "",
    "One",
    "Moss on cold wet stones",
    "moss ON cold stones!",
    "Moss on cold, wet grey stones",
]


class EdgeCaseDataset(random.Random):
    def write(self, output_dir: Path, clean_dataset_dir: str) -> str:
        """Write the generated tables as Parquet, copying the schema and model tables from the clean dataset."""
        for name in ("table_schemas", "linear_models", "forest_nodes"):
            shutil.copyfile(
                f"{clean_dataset_dir}/{name}.parquet", output_dir / f"{name}.parquet"
            )
        tables = {
            "index_lines": [self._index_line(line_id) for line_id in range(300)],
            "registry_shards": [self._shard(shard_id) for shard_id in range(40)],
            "registry_updates": [self._update(update_id) for update_id in range(60)]
            * 2,
            "work_labels": [self._label(label_id) for label_id in range(120)] * 2,
        }
        for name, rows in tables.items():
            pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
        return str(output_dir)

    def _patchy(self, record: dict) -> dict:
        return {
            key: None if self.random() < 0.07 else value
            for key, value in record.items()
            if self.random() > 0.05
        }

    def _some(self, factory, max_size: int = 3) -> list:
        return [
            None if self.random() < 0.1 else factory()
            for _ in range(self.randint(0, max_size))
        ]

    def _records(self, max_size: int = 3, **choices) -> list:
        """Generate records whose field values are sampled from lists or returned by callables."""

        def make_record() -> dict:
            return self._patchy(
                {
                    key: spec() if callable(spec) else self.choice(spec)
                    for key, spec in choices.items()
                }
            )

        return self._some(make_record, max_size)

    def _index_line(self, line_id: int) -> dict:
        work = {
            "id": "W0" if line_id % 3 == 0 else self.choice(_WORK_IDS),
            "doi": self.choice(["", "https://doi.example.org/"]) + self.choice(_DOIS),
            "title": self.choice(_TITLES),
            "field": self.choice(["", "Botany"]),
            "publication_year": self.randint(2019, 2023),
            "cited_by_count": self.choice([0, 0, 1, 3, 90, 400]),
            "is_paratext": self.random() < 0.1,
            "is_retracted": self.random() < 0.1,
            "open_access": self._patchy({"is_oa": self.random() < 0.5}),
            "biblio": self._patchy(
                {
                    "issue": self.choice([1, 2, 3, "SUPPL"]),
                    "first_page": 1,
                    "last_page": "S70",
                }
            ),
            "referenced_works": self._some(lambda: self.choice(_WORK_IDS[:40])),
            "authorships": self._records(
                author=[{}, {"id": ""}, {"id": "A1"}, {"id": "A2"}],
                institutions=lambda: self._records(
                    id=["", "I1", "i1", "I2"], country_code=["", "XA", "xa"]
                ),
            ),
        }
        location = {
            "source": {"id": self.choice([None, "S1", "S2"]), "type": "journal"}
        }
        text = json.dumps(
            self._patchy(work) | {"type": "review", "primary_location": location}
        )
        return {
            "line_id": line_id,
            "updated_date": self.choice(
                [None, *(date(2024, month, 5) for month in range(8, 13))]
            ),
            "file_name": self.choice("ab"),
            "line_text": self.choice(
                [text] * 30 + [text[:-1], text + text, f"[{text}]", "\t"]
            ),
        }

    def _date(self) -> object:
        edge_cases = [
            make_date_parts(),
            make_date_parts(2021, 2, 30),
            make_date_parts("2020", "3"),
            make_date_parts(2021, None),
            make_date_parts(1066),
            "2020-01-01",
            {},
        ]
        return (
            self.choice(edge_cases)
            if self.random() < 0.2
            else make_date_parts(self.randint(2020, 2021), self.randint(1, 12), 7)
        )

    def _item(self) -> dict:
        def make_affiliations() -> list:
            return self._records(
                name=["", "Moss Institute"],
                id=lambda: self._records(id=["o1", "o2"], extra=[1]),
            )

        reference_fields = {
            "journal-title": ["annals", ""],
            "volume": ["1"],
            "first-page": ["e5", "9"],
            "year": ["2020a", "202"],
        }
        license_fields = {
            "content-version": ["vor", "am"],
            "delay-in-days": [0, "-3", "30"] * 5 + ["soon"],
        }
        return self._patchy(
            {
                "DOI": self.choice(_DOIS),
                "member": self.choice([1, "1", "02", 3] * 3 + ["n/a", " 1"]),
                "type": self.choice(["journal-article"] * 4 + ["book"]),
                "publisher": self.choice(["", "Moss Press", "moss press"]),
                "title": self.choice(
                    [self._some(lambda: self.choice(_TITLES)), self.choice(_TITLES)]
                ),
                "container-title": self.choice([[" Annals "], "", []]),
                "ISSN": self.choice(
                    [self._some(lambda: f"{self.randint(1, 25)}x", 2), " 1X,2x ,"]
                ),
                "abstract": self.choice(["", " "]),
                "volume": "1 ",
                "page": self.choice(["E5-9", "9", "-"]),
                "is-referenced-by-count": self.choice([0, "7"]),
                **{
                    key: self._date()
                    for key in ("issued", "indexed", "accepted", "published-online")
                },
                "event": self._patchy({"end": self._date()}),
                "journal-issue": self._patchy(
                    {"issue": "", "published-print": self._date()}
                ),
                "author": self._records(
                    ORCID=["", "0001"], family=["Velm"], affiliation=make_affiliations
                ),
                "funder": self._records(
                    DOI=_DOIS[:6],
                    award=lambda: self._some(lambda: self.choice([" ", "a ", "A"])),
                ),
                "license": self._records(
                    URL=["https://OPEN-licenses.example/by", "closed"],
                    start=self._date,
                    **license_fields,
                ),
                "reference": self._records(6, DOI=["", *_DOIS[:9]], **reference_fields),
                "update-to": self._records(
                    1, DOI=_DOIS[:9], type=["Retraction", "erratum"], updated=self._date
                ),
            }
        )

    def _shard(self, shard_id: int) -> dict:
        text = json.dumps(
            {
                "items": [
                    *self._some(self._item, 9),
                    self.choice([7, "{}", [], {}]),
                    self._item(),
                ]
            }
        )
        return {
            "file_path": f"{self.choice(['2024/09', '2024/12', '2024/13', '2025/01', '2025/01'])}/{shard_id}.json.gz",
            "landed_at": _START + timedelta(hours=shard_id),
            "file_text": self.choice(
                [text] * 20 + [text[:-2], f"{text}]", f"[{text}]", '{"items": {}}', ""]
            ),
        }

    def _update(self, update_id: int) -> dict:
        item_json = json.dumps(self._item())
        return {
            "update_id": update_id,
            "doi": self.choice([None, "10.9/new", *_DOIS]),
            "member_id": self.choice([None, 1, 1, 2]),
            "indexed_at": self.choice(
                [
                    None,
                    _START.replace(year=2020),
                    _START,
                    _START + timedelta(minutes=30),
                ]
            ),
            "received_at": _START + timedelta(hours=update_id),
            "item_json": self.choice([item_json] * 8 + [item_json[1:], "[]", None]),
        }

    def _label(self, label_id: int) -> dict:
        return {
            "label_id": label_id,
            "work_id": self.choice([None, *_WORK_IDS]),
            "is_research": self.choice([None, True, False]),
            "curator": "c1",
            "labeled_at": _START + timedelta(days=self.randint(0, 2)),
        }
