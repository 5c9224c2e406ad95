"""Tests for token files, WARC archives and the shard commit protocol."""

import gzip
import hashlib
import random
import re
import zlib
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from cohortlens.llm import shards
from cohortlens.llm.jobs import load_word_tokenizer
from cohortlens.llm.token_files import (
    TokenLayout,
    TokenShard,
    read_token_files,
    write_token_files,
)
from cohortlens.llm.tokenizing import TextTokenizer
from cohortlens.llm.vocabularies import resolve_vocabulary_path
from cohortlens.llm.warc import ArchiveSettings, read_archives, write_archives
from tests.llm.corpora import (
    SCHEMAS,
    documents,
    make_edge_case_documents,
    make_edge_case_pages,
    random_sentence,
    table,
)
from tests.support import make_df, collect_rows

SMALL_SHARDS = TokenLayout(
    2, pad_id=9, sequence_length=16, batch_sequences=3, shard_tokens=300
)
SMALL_FILES = ArchiveSettings(file_bytes=1500)


def make_pages_df(spark, rows: list, num_partitions: int = 2):
    return make_df(spark, rows, SCHEMAS["pages"]).repartition(num_partitions)


def read_part_files(output_dir: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(output_dir.glob("part-*"))}


def test_per_word_encoding_matches_full_text_encoding():
    encode_by_word = load_word_tokenizer().encoder()
    encode_full_text = replace(load_word_tokenizer(), by_word=False).encoder()
    texts = [doc["text"] or "" for doc in make_edge_case_documents()]
    fragments = [
        *"aZßé.,;!?'st1 \n<|>ΣJ",
        "\u0301",
        "\u030c",
        "\u0338",
        "\u00a0",
        "<|endoftext|>",
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(2000)
    ]
    for batch in (texts[:12], texts[5:], [""], texts[::-1]):
        assert encode_by_word(pa.array(batch)) == encode_full_text(pa.array(batch))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_shards_store_tokens_as_fixed_length_masked_sequences(spark, tmp_path, end_id):
    tokenizer = TextTokenizer.from_file(resolve_vocabulary_path("byte_bpe_50k.json"))
    texts = [random_sentence(seed, seed * 7 % 90) for seed in range(80)]
    layout = replace(SMALL_SHARDS, end_id=end_id)
    encoder = tokenizer.load()
    manifest = write_token_files(
        table(spark, documents(texts)), str(tmp_path), tokenizer, layout
    )
    expected_ids = [[*encoder.encode(text).ids, end_id] for text in texts]

    stream = []
    for entry in manifest.orderBy("file").collect():
        assert entry.first_token == len(stream)
        shard = TokenShard(shards.open_shard(str(tmp_path / entry.file)))
        assert len(shard) == entry.n_sequences
        for ids, mask in shard:
            assert len(ids) == len(mask) == 16
            assert set(ids.to_pylist()[mask.true_count :]) <= {9}
            stream += ids.filter(mask).to_pylist()
    assert stream == sum(expected_ids, []) and manifest.count() > 20
    stored_df = read_token_files(spark, str(tmp_path)).sort("start")
    assert [row.ids for row in stored_df.collect()] == expected_ids


def test_shard_supports_zero_copy_and_ipc_stream_reads(spark, tmp_path):
    docs_df = table(spark, documents([random_sentence(1, 2000)]))
    (entry,) = write_token_files(
        docs_df, str(tmp_path), load_word_tokenizer(), SMALL_SHARDS
    ).collect()
    with shards.open_shard(str(tmp_path / entry.file)) as source:
        mmap_buffer = source.read_buffer()
        ids, mask = TokenShard(source)[100]
        for address in (ids.to_numpy().ctypes.data, mask.buffers()[1].address):
            assert (
                mmap_buffer.address < address < mmap_buffer.address + mmap_buffer.size
            )
        stream_table = pa.ipc.open_stream(mmap_buffer.slice(8)).read_all()
        assert stream_table["input_ids"].type == pa.list_(pa.uint16(), 16)
        assert stream_table["input_ids"][100].values == ids


def test_archives_do_not_depend_on_row_order_or_partitioning(spark, tmp_path):
    first_manifest = write_archives(
        make_pages_df(spark, make_edge_case_pages(), 1),
        str(tmp_path / "a"),
        SMALL_FILES,
    )
    reordered_df = make_pages_df(spark, make_edge_case_pages()[::-1] * 2, 5)
    second_manifest = write_archives(reordered_df, str(tmp_path / "b c"), SMALL_FILES)
    assert collect_rows(first_manifest) == collect_rows(second_manifest)
    assert read_part_files(tmp_path / "a") == read_part_files(tmp_path / "b c")


def test_files_roll_over_by_compressed_size_and_match_manifest(spark, tmp_path):
    manifest = write_archives(
        make_pages_df(spark, make_edge_case_pages()), str(tmp_path), SMALL_FILES
    )
    entries = manifest.orderBy("file").collect()
    files = read_part_files(tmp_path)
    page_ids = []
    assert [entry.file for entry in entries] == list(files)
    assert any("-000001-" in name[11:] for name in files)
    for entry, content in zip(entries, files.values()):
        assert (entry.n_bytes, entry.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        records, remaining = [], content
        while remaining:
            decompressor = zlib.decompressobj(31)
            last_offset = len(content) - len(remaining)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
        assert last_offset < SMALL_FILES.file_bytes
        assert (
            b"WARC-Type: warcinfo" in records[0] and len(records) == entry.n_records + 1
        )
        file_page_ids = [
            int(re.search(rb"\nWARC-Page-ID: (.*)\r", record)[1])
            for record in records[1:]
        ]
        assert (file_page_ids[0], file_page_ids[-1]) == (
            entry.first_page_id,
            entry.last_page_id,
        )
        page_ids += file_page_ids
    assert page_ids == sorted(page["page_id"] for page in make_edge_case_pages())


def test_payloads_round_trip_via_response_or_revisit_records(spark, tmp_path):
    write_archives(
        make_pages_df(spark, make_edge_case_pages()),
        str(tmp_path),
        ArchiveSettings(min_revisit_bytes=14),
    )
    records = {
        row.page_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    for page in make_edge_case_pages():
        record = records[page["page_id"]]
        payload = (page["html"] or "").encode()
        response_record = (
            record if record.refers_to is None else records[record.refers_to]
        )
        assert response_record.payload == payload
        assert len(payload) >= 14 or record.record_type == "response"
    warc_text = b"".join(
        map(gzip.decompress, read_part_files(tmp_path).values())
    ).decode()
    revisits = [row for row in records.values() if row.payload is None]
    referenced_ids = {records[row.refers_to].record_id for row in revisits}
    assert (
        set(re.findall(r"WARC-Refers-To: (.*)\r", warc_text)) == referenced_ids != set()
    )


def test_read_fails_on_corrupt_record(spark, tmp_path):
    uncompressed_settings = ArchiveSettings(compression_level=0)
    write_archives(
        make_pages_df(spark, [(1, None, "<p>right</p>")]),
        str(tmp_path),
        uncompressed_settings,
    )
    (path,) = tmp_path.glob("part-*")
    # Corrupt the payload while keeping the size unchanged and the gzip checksums valid.
    records = (
        gzip.decompress(path.read_bytes())
        .replace(b"right", b"wrong")
        .split(b"WARC/1.1")
    )
    path.write_bytes(
        b"".join(gzip.compress(b"WARC/1.1" + record, 0) for record in records[1:])
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_archives(spark, str(tmp_path)).collect()


def test_task_retry_after_commit_is_idempotent(spark, tmp_path, monkeypatch):
    write_archives(
        make_pages_df(spark, make_edge_case_pages()),
        str(tmp_path / "calm"),
        SMALL_FILES,
    )
    original_commit = shards.ShardFile.commit

    class FailOnceShardFile(shards.ShardFile):
        def commit(self):
            entry = original_commit(self)
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost")
            return entry

    monkeypatch.setattr("cohortlens.llm.warc.ShardFile", FailOnceShardFile)
    manifest = write_archives(
        make_pages_df(spark, make_edge_case_pages()),
        str(tmp_path / "rough"),
        SMALL_FILES,
    )
    assert read_part_files(tmp_path / "rough") == read_part_files(tmp_path / "calm")
    assert manifest.count() == len(read_part_files(tmp_path / "calm"))


def test_manifest_is_required_for_reads_and_prevents_overwrite(
    spark, tmp_path, monkeypatch
):
    class FailingShardFile(shards.ShardFile):
        def commit(self):
            raise OSError("disk full")

    pages_df = make_pages_df(spark, [(1, None, "a")])
    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr("cohortlens.llm.warc.ShardFile", FailingShardFile)
        write_archives(pages_df, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    write_archives(pages_df, str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 1
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(tmp_path))


def test_range_partitions_balance_bytes_with_skewed_keys_and_sizes(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id * id AS key", "if(id < 2000, 900, 100) AS size"
    )
    partitioned_df = shards.partition_by_bounds(
        skewed_df, "key", shards.compute_range_bounds(skewed_df)
    )
    sizes_df = (
        partitioned_df.selectExpr("spark_partition_id() AS part", "size")
        .groupBy("part")
        .sum("size")
    )
    assert max(total for _, total in sizes_df.collect()) < 1.5 * 3_600_000 / 12
