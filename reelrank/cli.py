"""Command line: run one batch job over a folder of raw tables.

    python -m reelrank JOB TABLES_DIR [--rows N] [--out FOLDER]

Without ``--out`` the first N rows are shown; with it the whole result is
written as parquet to FOLDER (which must not exist yet). ``python -m
reelrank --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import sys

from .plans import content, films, links, models, ratings, titles

JOBS = {
    # rating log
    "ingest_ratings": ratings.ingest_ratings,
    "rating_rejects": ratings.rating_rejects,
    "current_ratings": ratings.current_ratings,
    "late_rating_rows": ratings.late_rating_rows,
    "movie_rating_stats": ratings.movie_rating_stats,
    "approx_distinct_raters": ratings.approx_distinct_raters,
    "approx_median_rating": ratings.approx_median_rating,
    "recent_raters": ratings.recent_raters,
    "user_activity_profile": ratings.user_activity_profile,
    "split_ratings": ratings.split_ratings,
    "profile_columns": ratings.profile_columns,
    # watch lists
    "prepare_title_ratings": titles.prepare_title_ratings,
    "filter_watched": titles.filter_watched,
    "strip_year": titles.strip_year,
    "match_titles": titles.match_titles,
    "duplicate_title_matches": titles.duplicate_title_matches,
    "unmatched_watched_titles": titles.unmatched_watched_titles,
    "suggest_title_matches": titles.suggest_title_matches,
    "recover_misremembered_titles": titles.recover_misremembered_titles,
    "title_match_summary": titles.title_match_summary,
    "lookup_title": titles.lookup_title,
    "rating_histogram": titles.rating_histogram,
    "preview_rows": titles.preview_rows,
    "catalog_csv_roundtrip": titles.catalog_csv_roundtrip,
    "metadata_requests": titles.metadata_requests,
    # plots, tags and content similarity
    "extract_plot": content.extract_plot,
    "latest_plot_per_title": content.latest_plot_per_title,
    "enrich_rated_plots": content.enrich_rated_plots,
    "word_degrees": content.word_degrees,
    "extract_keywords": content.extract_keywords,
    "build_vocabulary": content.build_vocabulary,
    "term_counts": content.term_counts,
    "cosine_pairs": content.cosine_pairs,
    "similar_titles": content.similar_titles,
    "similar_titles_all": content.similar_titles_all,
    "approx_similar_pairs": content.approx_similar_pairs,
    "join_tags": content.join_tags,
    "collapse_tags": content.collapse_tags,
    "tag_similar_titles": content.tag_similar_titles,
    "recommend_by_plot": content.recommend_by_plot,
    "co_rated_films": content.co_rated_films,
    # the whole catalog
    "film_profiles": films.film_profiles,
    "predict_unrated_films": films.predict_unrated_films,
    # link graph
    "parse_link_dump": links.parse_link_dump,
    "explode_links": links.explode_links,
    "link_counts": links.link_counts,
    "frequent_links": links.frequent_links,
    "keep_frequent_links": links.keep_frequent_links,
    "index_links": links.index_links,
    "index_titles": links.index_titles,
    "encode_link_pairs": links.encode_link_pairs,
    "distinct_pairs": links.distinct_pairs,
    "link_graph_stats": links.link_graph_stats,
    "build_link_pairs": links.build_link_pairs,
    "train_link_embeddings": links.train_link_embeddings,
    "recommend_by_links": links.recommend_by_links,
    # collaborative filtering
    "train_als": models.train_als,
    "predict_ratings": models.predict_ratings,
    "holdout_rmse": models.holdout_rmse,
    "sweep_ranks": models.sweep_ranks,
    "tune_als_ranks": models.tune_als_ranks,
    "rank_error_intervals": models.rank_error_intervals,
    "train_full_model": models.train_full_model,
    "evaluate_top_n": models.evaluate_top_n,
    "rank_unwatched_titles": models.rank_unwatched_titles,
    "append_personal_ratings": models.append_personal_ratings,
    "retrain_with_new_user": models.retrain_with_new_user,
    "unrated_items": models.unrated_items,
    "recommend_unseen_for_user": models.recommend_unseen_for_user,
    "recommend_unseen_all_users": models.recommend_unseen_all_users,
    "recommend_top_item_per_user": models.recommend_top_item_per_user,
    "recommend_for_new_users": models.recommend_for_new_users,
    "films_alike_by_model": models.films_alike_by_model,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelrank", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show")
    parser.add_argument("--out", help="write the result as parquet to this new folder")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables_dir:
        parser.error(f"unknown job or missing tables folder: {args.job}")
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"reelrank {args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
