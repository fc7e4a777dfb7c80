"""Run one of the training-data jobs from Parquet tables to a new output folder."""

import argparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wattlas.llm import (
    credentials,
    decontamination,
    hard_negatives,
    languages,
    near_duplicates,
    packing,
    perplexity,
    personal_data,
    spelling,
    token_files,
    url_filter,
    warc,
)

# Maps each command to its help text and positional input arguments.
COMMANDS = {
    "archive": ("write pages to WARC archives", "pages"),
    "unarchive": ("read WARC archives into whole payloads", "archives"),
    "urls": ("allow or block each page by its URL", "pages site_rules labelled_urls"),
    "languages": ("identify each document's language", "documents labelled_texts"),
    "quality": ("judge each document by its perplexity", "documents labels"),
    "text-copies": ("group documents by their SimHash", "documents"),
    "vector-copies": ("group embeddings by their cosine", "embeddings"),
    "leaks": ("list the documents that contain benchmark items", "documents benchmark"),
    "personal-data": ("find and mask personal data", "documents labelled_spans"),
    "secrets": ("find and redact passwords, keys and tokens", "documents"),
    "pack": ("pack documents into training sequences", "documents tokenizer"),
    "spelling": ("group the spelling variants of all words", "documents"),
    "write-tokens": (
        "write documents as compressed token files",
        "documents tokenizer",
    ),
    "read-tokens": (
        "read token files back into the ids of each document",
        "token_files",
    ),
    "negatives": (
        "mine hard negatives for contrastive training",
        "labelled_embeddings",
    ),
}

INPUTS = {
    "archives": "folder of .warc and .warc.gz files",
    "benchmark": "table of item_id and text",
    "documents": "table of doc_id, text, lang and source",
    "embeddings": "table of vec_id and embedding",
    "labelled_embeddings": "table of vec_id, embedding and label",
    "labelled_spans": "table of text and spans (kind, start, end)",
    "labelled_texts": "table of text and lang",
    "labelled_urls": "table of url and blocked",
    "labels": "table of doc_id, quality and toxic",
    "pages": "table of page_id, url and html",
    "site_rules": "table of host, path and verdict",
    "token_files": "folder of .tok files with their manifest",
    "tokenizer": "JSON file of the tokenizers library",
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="wattlas.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (help_text, inputs) in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        for path in inputs.split():
            subparser.add_argument(path, help=INPUTS[path])
        subparser.add_argument("output", help="a new folder")
        if name == "secrets":
            subparser.add_argument(
                "--findings", help="table of triaged findings to learn from"
            )
        if name == "negatives":
            subparser.add_argument(
                "--anchors", default="true", help="SQL condition on their rows"
            )
    args = parser.parse_args(argv)

    builder = SparkSession.builder.appName(f"wattlas {args.command}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    docs_df = spark.read.parquet(args.documents) if "documents" in args else None
    match args.command:
        case "archive":
            warc.write_archives(spark.read.parquet(args.pages), args.output)
            return
        case "unarchive":
            result_df = warc.read_archives(spark, args.archives)
        case "urls":
            pages_df = spark.read.parquet(args.pages)
            site_rules_df = spark.read.parquet(args.site_rules)
            mined_rules = url_filter.mine_rules(spark.read.parquet(args.labelled_urls))
            result_df = url_filter.filter_urls(pages_df, site_rules_df, mined_rules)
        case "languages":
            model = languages.train_language_identifier(
                spark.read.parquet(args.labelled_texts)
            )
            result_df = languages.identify_languages(docs_df, model)
        case "quality":
            result_df = perplexity.evaluate_quality(
                docs_df, spark.read.parquet(args.labels)
            )
        case "text-copies":
            result_df = near_duplicates.cluster_by_simhash(docs_df)
        case "vector-copies":
            result_df = near_duplicates.cluster_by_embedding(
                spark.read.parquet(args.embeddings)
            )
        case "leaks":
            result_df = decontamination.find_contamination(
                docs_df, spark.read.parquet(args.benchmark)
            )
        case "personal-data":
            tagger = personal_data.train_tagger(spark.read.parquet(args.labelled_spans))
            result_df = personal_data.find_personal_data(docs_df, tagger)
        case "secrets":
            findings_df = credentials.generate_synthetic_findings(spark)
            if args.findings:
                findings_df = spark.read.parquet(args.findings)
            result_df = credentials.find_secrets(
                docs_df, credentials.train_forest(findings_df)
            )
        case "pack":
            result_df = packing.pack_sequences(docs_df, args.tokenizer)
        case "spelling":
            result_df = spelling.group_variants(
                spelling.extract_document_words(docs_df)
            )
        case "write-tokens":
            token_files.write_token_files(docs_df, args.tokenizer, args.output)
            return
        case "read-tokens":
            result_df = token_files.read_token_files(spark, args.token_files)
        case "negatives":
            embeddings_df = spark.read.parquet(args.labelled_embeddings)
            result_df = hard_negatives.mine_negatives(
                embeddings_df, F.expr(args.anchors)
            )
    result_df.write.parquet(args.output)


if __name__ == "__main__":
    main()
