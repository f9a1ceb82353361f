"""Named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from newsloom.plans import (catalogue, classifier, corpus, erasure, evaluation, retraining, text,
                            trends, users)

JOBS = {
    "validate_catalogue_rows": catalogue.validate_catalogue_rows,
    "duplicate_post_report": catalogue.duplicate_post_report,
    "dedupe_catalogue": catalogue.dedupe_catalogue,
    "latest_posts_per_feed": catalogue.latest_posts_per_feed,
    "catalogue_category_counts": catalogue.catalogue_category_counts,
    "sample_posts_per_category": catalogue.sample_posts_per_category,
    "corpus_counts": corpus.corpus_counts,
    "label_index": corpus.label_index,
    "conform_labeled_rows": corpus.conform_labeled_rows,
    "ingest_labeled_corpus": corpus.ingest_labeled_corpus,
    "train_test_split": corpus.train_test_split,
    "load_abbreviation_lexicon": text.load_abbreviation_lexicon,
    "strip_digits": text.strip_digits,
    "expand_abbreviations": text.expand_abbreviations,
    "replace_emoji": text.replace_emoji,
    "tokenize_text": text.tokenize_text,
    "lemmatize_tokens": text.lemmatize_tokens,
    "remove_stopwords": text.remove_stopwords,
    "clean_labeled_corpus": text.clean_labeled_corpus,
    "clean_catalogue_titles": text.clean_catalogue_titles,
    "term_document_counts": text.term_document_counts,
    "category_vocabularies": text.category_vocabularies,
    "hashed_term_counts": text.hashed_term_counts,
    "tfidf_weights": text.tfidf_weights,
    "prediction_accuracy": evaluation.prediction_accuracy,
    "confusion_matrix": evaluation.confusion_matrix,
    "one_vs_rest_counts": evaluation.one_vs_rest_counts,
    "per_class_metrics": evaluation.per_class_metrics,
    "dominant_topic": evaluation.dominant_topic,
    "train_category_classifier": classifier.train_category_classifier,
    "predict_categories": classifier.predict_categories,
    "classify_texts": classifier.classify_texts,
    "classifier_drift": classifier.classifier_drift,
    "classifier_drift_by_version": users.classifier_drift_by_version,
    "evaluate_classifier_holdout": classifier.evaluate_classifier_holdout,
    "classifier_grid_search": classifier.classifier_grid_search,
    "min_doc_freq_sweep": classifier.min_doc_freq_sweep,
    "user_history_latest": users.user_history_latest,
    "user_category_counts": users.user_category_counts,
    "user_dominant_category": users.user_dominant_category,
    "user_interests": users.user_interests,
    "recommend_posts": users.recommend_posts,
    "recommendation_feed": users.recommendation_feed,
    "recommendation_coverage": users.recommendation_coverage,
    "backtest_user_interests": users.backtest_user_interests,
    "track_interest_changes": users.track_interest_changes,
    "notify_new_posts": users.notify_new_posts,
    "trending_terms": trends.trending_terms,
    "retrain_with_live_posts": retraining.retrain_with_live_posts,
    "erase_user_data": erasure.erase_user_data,
}
