"""Pure-Python reference implementations of the operators, intended for small inputs."""

import base64
import hashlib
import re
from collections import Counter, defaultdict
from itertools import batched, combinations


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def nulls_last(value) -> tuple:
    return value is None, value or 0


def page_archive(pages: list[dict]) -> list[dict]:
    responses, report = {}, []
    for page in sorted(
        pages, key=lambda page: nulls_last(page["page_id"] and -page["page_id"])
    ):
        payload = (page["html"] or "").encode()
        report.append(
            {
                "page_id": page["page_id"],
                "payload_bytes": len(payload),
                "payload_digest": base64.b32encode(
                    hashlib.sha1(payload).digest()
                ).decode(),
                "record_type": "revisit" if payload in responses else "response",
                "refers_to": responses.get(payload),
            }
        )
        responses.setdefault(payload, page["page_id"])
    return report


def shared_line_report(documents: list[dict]) -> list[dict]:
    def normalize(line: str) -> str:
        return ascii_lower(line.strip(" \t\v\f\r"))

    doc_ids_by_line, report = defaultdict(set), []
    doc_lines = [(row["doc_id"], (row["text"] or "").split("\n")) for row in documents]
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    owner_ids = {
        line: max(ids - {None})
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    for doc_id, lines in doc_lines:
        retained_lines = [
            line for line in lines if owner_ids.get(normalize(line), doc_id) == doc_id
        ]
        counts = {"n_lines": len(lines), "n_dropped": len(lines) - len(retained_lines)}
        report.append(
            {
                "doc_id": doc_id,
                **counts,
                "kept_sha256": sha256("\n".join(retained_lines)),
            }
        )
    return report


def contamination_report(documents: list[dict], benchmark: list[dict]) -> list[dict]:
    def tokenize(row: dict) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        )

    item_ids_by_ngram, report = defaultdict(set), []
    for item in benchmark:
        words = tokenize(item)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[words[start : start + 10]].add(item["item_id"])
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for row in documents:
        words, hits, item_ids = tokenize(row), set(), set()
        for start, size in (
            (start, size)
            for size in ngram_sizes
            for start in range(len(words) - size + 1)
        ):
            if matched_ids := item_ids_by_ngram.get(words[start : start + size]):
                hits.update(range(start, start + size))
                item_ids.update(map(str, matched_ids - {None}))
        counts = {
            "n_words": len(words),
            "n_hit": len(hits),
            "n_items": len(item_ids),
            "contaminated": bool(hits),
        }
        report.append(
            {
                "doc_id": row["doc_id"],
                **counts,
                "items_sha256": sha256(",".join(sorted(item_ids))),
            }
        )
    return report


def exact_copy_groups(documents: list[dict]) -> list[dict]:
    groups, report = defaultdict(list), []
    for row in sorted(
        documents, key=lambda row: (-len(row["text"] or ""), nulls_last(row["doc_id"]))
    ):
        groups[re.sub(r"[\x20\x09-\x0D]", "", row["text"] or "")].append(row["doc_id"])
    for text, ids in groups.items():
        group_fields = {
            "keep_id": ids[0],
            "group_size": len(ids),
            "text_sha256": sha256(text),
        }
        report += (
            {"doc_id": doc_id, "kept": rank == 0, **group_fields}
            for rank, doc_id in enumerate(ids)
        )
    return report


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return components


def similar_text_groups(
    rows: list[tuple], shingle_size: int, percent: int = 80
) -> list[dict]:
    """Cluster near-duplicate (id, text) rows by the all-pairs Jaccard similarity of their shingle sets."""
    shingles = [shingle_set(text, shingle_size) for _, text in rows]

    def is_similar(left: frozenset, right: frozenset) -> bool:
        sizes = sorted([len(left), len(right)])
        if not left or 100 * sizes[0] < percent * sizes[1]:
            return False
        return 100 * (overlap := len(left & right)) >= percent * (sum(sizes) - overlap)

    indices = range(len(rows))
    groups = connected_components(
        indices,
        (
            pair
            for pair in combinations(indices, 2)
            if is_similar(shingles[pair[0]], shingles[pair[1]])
        ),
    )
    return [
        {
            "doc_id": rows[i][0],
            "n_shingles": len(shingles[i]),
            "component_id": min(
                (rows[member][0] for member in groups[i]), key=nulls_last
            ),
        }
        for i in indices
    ]


def leaf_hash(row: dict) -> str:
    values = (row[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves: list[str], fanout: int) -> tuple[str, list[list[dict]]]:
    """Return the Merkle root and each leaf's proof path (its sibling hashes at every level)."""
    paths = [[] for _ in leaves]
    level = leaves
    leaves_per_node = 1
    while len(level) > 1:
        groups = list(batched(level, fanout))
        for leaf_idx, path in enumerate(paths):
            group_idx, pos = divmod(leaf_idx // leaves_per_node, fanout)
            path.append(
                {
                    "left": "".join(groups[group_idx][:pos]),
                    "right": "".join(groups[group_idx][pos + 1 :]),
                }
            )
        level = [sha256("".join(group)) for group in groups]
        leaves_per_node = leaves_per_node * fanout
    return level[0], paths


def build_merkle_proofs(rows: list[dict], fanout: int = 8) -> list[dict]:
    langs = sorted(
        {row["lang"] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(
        rows,
        key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0, leaf_hash(row)),
    )
    partitions = [[row for row in sorted_rows if row["lang"] == lang] for lang in langs]
    subtrees = [
        build_merkle_tree([leaf_hash(row) for row in partition], fanout)
        for partition in partitions
    ]
    root, upper_paths = build_merkle_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        {
            "doc_id": row["doc_id"],
            "leaf": leaf_hash(row),
            "subroot": subroot,
            "root": root,
            "proof": path + upper_path,
        }
        for partition, (subroot, paths), upper_path in zip(
            partitions, subtrees, upper_paths
        )
        for row, path in zip(partition, paths)
    ]


def delivery_audit(rows: list[dict], delivery: list[dict]) -> list[dict]:
    """Verify the delivered rows against the Merkle proofs of `rows`. Assumes unique document IDs."""
    delivered_hashes = {row["doc_id"]: leaf_hash(row) for row in delivery}
    audit = []
    for entry in build_merkle_proofs(rows):
        digest, proof = delivered_hashes[entry["doc_id"]], entry.pop("proof")
        for step in proof:
            digest = sha256(step["left"] + digest + step["right"])
        proof_hash = sha256("".join(step["left"] + step["right"] for step in proof))
        audit.append(
            {
                **entry,
                "proof_sha256": proof_hash,
                "folded_root": digest,
                "verified": digest == entry["root"],
            }
        )
    return audit


def source_divergence(
    rows: list[dict], min_documents: int, smoothing: int, top_terms: int
) -> list[dict]:
    """Compute source divergence from dense term distributions over each language's filtered vocabulary."""
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    report = []
    for row in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(row["text"]))
        counts[row["lang"] or ""][row["source"] or ""].update(terms)
        doc_freqs[row["lang"] or ""].update(set(terms))

    def compute_distribution(term_counts: Counter, vocab: list[str]) -> dict:
        total = sum(term_counts[term] + smoothing for term in vocab)
        return {
            term: 1 + 10**9 * (term_counts[term] + smoothing) // total for term in vocab
        }

    for lang, sources in counts.items():
        vocab = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= min_documents
        ]
        q = compute_distribution(sum(sources.values(), Counter()), vocab)
        dists = {
            source: compute_distribution(term_counts, vocab)
            for source, term_counts in sources.items()
        }
        for source, p in dists.items():
            pairs = {
                other: sum(abs(p[t] - dists[other][t]) for t in vocab)
                for other in sources
                if other != source
            }
            terms = {
                term: p[term] - q[term]
                for term in vocab
                if sources[source][term] and p[term] > q[term]
            }
            for part, values, limit in [
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ]:
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                report += (
                    {
                        "lang": lang,
                        "source": source,
                        "part": part,
                        "item": item,
                        "value": value,
                        "rank": rank,
                    }
                    for rank, (item, value) in enumerate(ranked, 1)
                )
    return report
