"""Naive Python reference implementations that compute the expected output of the corpus jobs."""

import base64
import hashlib
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import tiktoken
from tokenizers import Tokenizer

from cohortlens.llm.byte_bpe import SPLIT_PATTERN
from cohortlens.llm.jobs import BYTE_VOCABULARY_FILE, EOS_TOKEN_ID, WORD_VOCABULARY_FILE
from cohortlens.llm.quality import QualityRules
from cohortlens.llm.vocabularies import resolve_vocabulary_path

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def sort_by_id(rows: list[dict], key: str = "doc_id") -> list[dict]:
    return sorted(rows, key=lambda row: row[key])


def token_stream(docs: list[dict]) -> list[dict]:
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path(WORD_VOCABULARY_FILE)))
    offset = 0
    rows = []
    for doc in sort_by_id(docs):
        ids = [
            *tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids,
            EOS_TOKEN_ID,
        ]
        checksum = zlib.crc32(pack_token_ids(ids))
        rows.append(
            dict(
                doc_id=doc["doc_id"],
                start=offset,
                n_tokens=len(ids),
                ids_crc32=checksum,
            )
        )
        offset += len(ids)
    return rows


def archived_pages(pages: list[dict]) -> list[dict]:
    first_id_by_payload, rows = {}, []
    for page in sort_by_id(pages, "page_id"):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        rows.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "response" if first_id == page["page_id"] else "revisit",
                "refers_to": None if first_id == page["page_id"] else first_id,
            }
        )
    return rows


def deduplicate_passage_words(
    docs: list[dict], width: int = 13
) -> dict[int, list[str]]:
    seen_ngrams, kept_words = set(), {}
    for doc in sort_by_id(docs):
        doc_words = words(doc["text"])
        ngrams = [
            tuple(doc_words[i : i + width]) for i in range(len(doc_words) - width + 1)
        ]
        removed_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for k in range(width)
        }
        kept_words[doc["doc_id"]] = [
            word for i, word in enumerate(doc_words) if i not in removed_positions
        ]
        seen_ngrams.update(ngrams)
    return kept_words


def repeated_passages(docs: list[dict]) -> list[dict]:
    kept_words = deduplicate_passage_words(docs)
    return [
        {
            "doc_id": doc["doc_id"],
            "n_words": len(words(doc["text"])),
            "n_removed": len(words(doc["text"])) - len(kept_words[doc["doc_id"]]),
            "kept_sha256": sha256(" ".join(kept_words[doc["doc_id"]])),
        }
        for doc in docs
    ]


def shingles(text: str | None, width: int) -> frozenset:
    doc_words = words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(doc_words) - width + 1, 1) if doc_words else 0)
    return frozenset(" ".join(doc_words[i : i + width]) for i in starts)


def find_connected_components(nodes, edges) -> dict[int, int]:
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in parent}


def near_copies(docs: list[dict], width: int = 2, percent: int = 80) -> list[dict]:
    shingle_sets = {doc["doc_id"]: shingles(doc["text"], width) for doc in docs}

    def is_similar(a: frozenset, b: frozenset) -> bool:
        if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
            return False
        intersection_size = len(a & b)
        return 100 * intersection_size >= percent * (
            len(a) + len(b) - intersection_size
        )

    component_ids = find_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(*map(shingle_sets.get, pair))
        ),
    )
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(doc_shingles),
            "component_id": component_ids[doc_id],
            "kept": component_ids[doc_id] == doc_id,
        }
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def normalize_line(line: str) -> str:
    return "".join(words(line)).lower()


def find_frequent_line_positions(
    docs: list[dict],
    page_key,
    max_count: int,
    max_ratio: float,
    short_line_chars: float = float("inf"),
) -> dict[int, list[int]]:
    pages_by_source = defaultdict(set)
    pages_by_line = defaultdict(set)
    line_lengths = defaultdict(set)
    for doc in docs:
        pages_by_source[doc["source"]].add(page_key(doc))
        for line in filter(words, (doc["text"] or "").split("\n")):
            pages_by_line[doc["source"], normalize_line(line)].add(page_key(doc))
            line_lengths[doc["source"], normalize_line(line)].add(
                sum(map(len, words(line)))
            )

    def is_frequent(source: str, line: str) -> bool:
        page_count = len(pages_by_line[source, normalize_line(line)])
        is_long = (
            page_count > 0
            and min(line_lengths[source, normalize_line(line)]) > short_line_chars
        )
        return page_count > max_count and (
            is_long or page_count / len(pages_by_source[source]) > max_ratio
        )

    return {
        doc["doc_id"]: [
            position
            for position, line in enumerate((doc["text"] or "").split("\n"))
            if is_frequent(doc["source"], line)
        ]
        for doc in docs
    }


def boilerplate(
    docs: list[dict], max_ratio: float = 0.02, min_pages: int = 3
) -> list[dict]:
    removed_by_doc = find_frequent_line_positions(
        docs, lambda doc: doc["doc_id"], min_pages - 1, max_ratio
    )
    rows = []
    for doc in docs:
        lines, removed_positions = (doc["text"] or "").split("\n"), removed_by_doc[
            doc["doc_id"]
        ]
        text = "\n".join(
            line
            for position, line in enumerate(lines)
            if position not in removed_positions
        )
        rows.append(
            dict(
                doc_id=doc["doc_id"],
                n_lines=len(lines),
                removed_lines=removed_positions,
                text=text,
            )
        )
    return rows


def quality(docs: list[dict], rules: QualityRules = QualityRules()) -> list[dict]:
    thresholds = rules.max_line_documents, rules.max_line_share, rules.short_line_chars
    removed_by_doc = find_frequent_line_positions(
        docs, lambda doc: doc["text"] or "", *thresholds
    )
    return [
        _compute_quality_metrics(
            d["doc_id"], d["text"] or "", removed_by_doc[d["doc_id"]], rules
        )
        for d in docs
    ]


def _compute_quality_metrics(
    doc_id: int, text: str, removed_positions: list[int], rules: QualityRules
) -> dict:
    doc_words, lines = words(text), text.split("\n")
    ngrams = [tuple(doc_words[i : i + 5]) for i in range(len(doc_words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    non_blank_lines = list(filter(words, lines))
    word_chars = sum(map(len, doc_words))
    remaining_chars = word_chars - sum(
        len(word) for position in removed_positions for word in words(lines[position])
    )
    base_failed = len(doc_words) < 10 or 100 * len(repeated_positions) > 20 * len(
        doc_words
    )
    depleted = bool(removed_positions) and (
        remaining_chars < rules.min_remaining_chars
        or 100 * remaining_chars < rules.min_remaining_percent * word_chars
    )
    return {
        "doc_id": doc_id,
        "n_words": len(doc_words),
        "word_chars": word_chars,
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(non_blank_lines) - len(set(non_blank_lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": base_failed,
        "kept": not base_failed and not depleted,
        "n_removed_lines": len(removed_positions),
        "depleted": depleted,
    }


def build_byte_encoding(name: str = BYTE_VOCABULARY_FILE) -> tiktoken.Encoding:
    entries = map(bytes.split, resolve_vocabulary_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def byte_round_trips(docs: list[dict]) -> list[dict]:
    encoding, rows = build_byte_encoding(), []
    for doc in docs:
        ids = encoding.encode_ordinary(doc["text"] or "")
        digests = dict(
            ids_sha256=sha256(pack_token_ids(ids)),
            decoded_sha256=sha256(doc["text"] or ""),
        )
        rows.append(dict(doc_id=doc["doc_id"], n_tokens=len(ids), **digests))
    return rows


def exact_copies(docs: list[dict]) -> list[dict]:
    groups, rows = defaultdict(list), []
    for doc in docs:
        groups["".join(words(doc["text"]))].append(
            (-len(doc["text"] or ""), doc["doc_id"])
        )
    for content, group in groups.items():
        group_fields = dict(keep_id=min(group)[1], group_size=len(group))
        for _, doc_id in group:
            is_kept = doc_id == group_fields["keep_id"]
            rows.append(
                dict(
                    doc_id=doc_id,
                    **group_fields,
                    kept=is_kept,
                    text_sha256=sha256(content),
                )
            )
    return rows
