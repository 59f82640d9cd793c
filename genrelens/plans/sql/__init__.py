"""DuckDB statements that state what some jobs return, over the input tables as views.

Each ``<name>.sql`` file computes the rows of the job of the same name; the
tests run them beside the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

ORACLE_NAMES = [
    "build_mentions", "mention_sentiments", "normalized_entity_names", "entity_lemmas", "review_file_ids",
    "analyzer_call_outcomes", "decoded_genre_labels", "build_facts", "build_profiles", "entity_vocabulary",
    "genre_tfidf", "genre_tfidf_min_tf", "term_weights", "genre_bags", "entity_sentiment_stats",
    "top_genre_entities", "genre_sentiment_summary", "most_positive_mentions", "genre_merged_sentiment",
    "merge_duplicate_mentions", "genre_domain", "query_mentions", "query_entity_stats", "pooled_query_sentiment",
    "query_summaries", "train_genre_classifier", "classify_texts", "classify_texts_raw_tf", "relative_genre_scores",
    "evaluate_classifier", "match_texts_gaussian", "match_texts_histogram", "match_texts_premerged",
    "weighted_match_scores", "compare_orientations", "orientation_overlap", "top_match_entities",
    "label_row_ids", "pair_reviews_labels_by_position", "label_join_coverage", "label_rows_validated",
    "film_genre_reviews", "pending_analysis", "stage_row_counts", "genre_stat_lists", "review_mention_lists",
    "read_reviews_joined", "genre_label_index", "upsert_mentions", "write_profiles_partitioned",
    "read_selected_profiles", "build_legacy_profiles", "save_reload_classifier", "unkeyed_review_files",
    "label_na_counts", "incremental_profiles", "sorted_statistics_report", "rank_genres_by_match", "film_against_genre",
    "evaluate_single_reviews", "evaluate_matching", "explain_genre_choice", "fill_missing_genres",
]


INCLUDE = "-- include: "
# includes a part again, with its own parts, inside a nested WITH scope
INCLUDE_FRESH = "-- include-fresh: "


def load(name: str, _seen: set[str] | None = None) -> str:
    """The statement of ``name``; ``-- include: <part>`` lines are replaced by that part's text.

    Each part is included once, however many parts ask for it.
    """
    top = _seen is None
    seen = set() if _seen is None else _seen
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    out = []
    for line in text.splitlines():
        if line.startswith(INCLUDE_FRESH):
            part = load(line[len(INCLUDE_FRESH):].strip(), set())
            part = "\n".join(x for x in part.splitlines() if not x.startswith("-- ")).strip()
            out.append(part.rstrip(","))
        elif line.startswith(INCLUDE):
            part_name = line[len(INCLUDE):].strip()
            if part_name in seen:
                continue
            seen.add(part_name)
            part = load(part_name, seen)
            part = "\n".join(x for x in part.splitlines() if not x.startswith("-- ")).strip()
            if part:
                out.append(part if part.endswith(",") else part + ",")
        else:
            out.append(line)
    joined = "\n".join(out)
    return joined.replace(",\nSELECT", "\nSELECT") if top else joined


def oracles() -> dict[str, str]:
    return {name: load(name) for name in ORACLE_NAMES}
