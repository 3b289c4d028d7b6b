import io
import random
import struct
from collections import Counter
from hashlib import sha1

import pytest
import zstandard
from pyspark.errors import AnalysisException

from colophon.llm import plans
from colophon.llm.warc import ArchiveOptions, read_archives, write_archives
from colophon.llm.warc_format import (
    compress_archive,
    format_record,
    parse_record,
    read_archive,
)
from tests.llm.corpora import (
    collect_row_counts,
    make_random_text,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def expected_records(pages) -> Counter:
    payloads = [(page[0], (page[2] or "").encode()) for page in pages]
    max_id_by_payload = {}
    records = Counter()
    for page_id, payload in payloads:
        if page_id is not None and len(payload) >= 1_000:
            max_id_by_payload[payload] = max(
                max_id_by_payload.get(payload, page_id), page_id
            )
    for page_id, payload in payloads:
        response_id = max_id_by_payload.get(payload, page_id)
        type_and_reference = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        records[
            page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference
        ] += 1
    return records


def test_edge_case_pages_round_trip(spark, tmp_path):
    forged_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"
    pages = [(n, f"http://site.invalid/{n}", "é" * 500) for n in (3, 9, 9, 5, None)]
    pages += [(n, "", "x" * 999) for n in (10, 11)] + [
        (12, None, None),
        (13, "http://site.invalid/é\r\nA: b", forged_header),
    ]
    pages += [(14, "u", make_random_text(random.Random(0), 500_000)), (-15, "u", "")]
    archive_dir = str(tmp_path / "archives")
    write_archives(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA)), archive_dir
    )
    records_df = read_archives(spark, archive_dir)
    assert collect_row_counts(records_df, *COLUMNS) == expected_records(pages)
    responses = {
        row.page_id: row
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert all(
        responses[n].payload == (html or "").encode()
        for n, _, html in pages
        if n in responses
    )
    assert (responses[12].url, responses[13].url) == (
        "about:blank",
        "http://site.invalid/%C3%A9%0D%0AA:%20b",
    )


def test_each_archive_has_a_dictionary_and_a_frame_per_record(
    spark, data_dir, tmp_path
):
    pages_df = plans.read_table(spark, data_dir, "pages")
    archive_dir = tmp_path / "archives"
    write_archives(pages_df, str(archive_dir), ArchiveOptions(archive_bytes=300_000))
    records = read_archives(spark, str(archive_dir)).collect()
    files = list(archive_dir.glob("*.warc.zst"))
    bytes_with_dictionary = 0
    bytes_without_dictionary = 0
    assert len(files) > 1 and len(records) == pages_df.count()
    for file in files:
        archive = file.read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        assert magic == 0x184D2A5D and dictionary.dict_id()
        decompressor = zstandard.ZstdDecompressor(dictionary)
        frames = [
            decompressor.decompress(archive[row.offset :])
            for row in records
            if row.archive.endswith(file.name)
        ]
        assert (
            b"".join(frames)
            == decompressor.stream_reader(
                io.BytesIO(archive), read_across_frames=True
            ).read()
        )
        bytes_with_dictionary += len(archive)
        bytes_without_dictionary += sum(
            len(zstandard.compress(frame)) for frame in frames
        )
    assert bytes_with_dictionary < 0.9 * bytes_without_dictionary


def test_truncated_or_corrupted_archive_raises():
    archive = compress_archive(
        [format_record({"WARC-Type": "response"}, b"made up" * 50)], level=3
    )
    assert [parse_record(record)[1] for _, record in read_archive(archive)] == [
        b"made up" * 50
    ]
    for corrupted in (
        archive[:-1],
        archive[:20],
        archive[:-1] + bytes([archive[-1] ^ 1]),
    ):
        with pytest.raises((ValueError, zstandard.ZstdError)):
            list(read_archive(corrupted))


def test_empty_table_round_trips_and_existing_directory_raises(spark, tmp_path):
    pages_df = spark.createDataFrame([], PAGES_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    write_archives(pages_df, archive_dir)
    assert read_archives(spark, archive_dir).collect() == []
    with pytest.raises(AnalysisException):
        write_archives(pages_df, archive_dir)


def test_plan_matches_reference_on_dataset(spark, data_dir):
    pages = (
        plans.read_table(spark, data_dir, "pages")
        .select("page_id", "url", "html")
        .collect()
    )
    assert collect_row_counts(
        plans.warc_round_trip(spark, data_dir)
    ) == expected_records(pages)
