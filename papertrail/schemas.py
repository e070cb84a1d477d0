"""Explicit schemas of the data model.

Reading with a declared schema avoids an inference pass over the input and
keeps types stable across files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()

# The 15 fields of a protein-domain scanner's tab-separated output, in file order.
ANNOTATION_SCHEMA = T.StructType(
    [
        T.StructField("protein_accession", S),
        T.StructField("sequence_md5", S),
        T.StructField("sequence_length", I),
        T.StructField("analysis", S),
        T.StructField("signature_accession", S),
        T.StructField("signature_description", S),
        T.StructField("start_location", I),
        T.StructField("stop_location", I),
        T.StructField("score", S),
        T.StructField("status", S),
        T.StructField("run_date", S),
        T.StructField("interpro_annot_accession", S),
        T.StructField("interpro_annot_description", S),
        T.StructField("go_terms", S),
        T.StructField("pathway_annotations", S),
    ]
)

# The 14 fields of the article table, in stored order.
ARTICLE_FIELDS = [
    T.StructField("pmid", S),
    T.StructField("language", S),
    T.StructField("author", S),
    T.StructField("title", S),
    T.StructField("co_authors", T.ArrayType(S)),
    T.StructField("journal", S),
    T.StructField("key_words", T.ArrayType(S)),
    T.StructField("doi", S),
    T.StructField("pmc", S),
    T.StructField("publish_date", T.DateType()),
    T.StructField("ref_ids", T.ArrayType(S)),
    T.StructField("ref_authors", T.ArrayType(T.ArrayType(S))),
    T.StructField("ref_titles", T.ArrayType(S)),
    T.StructField("ref_type", S),
]
ARTICLE_SCHEMA = T.StructType(ARTICLE_FIELDS)
ARTICLE_COLUMNS = [f.name for f in ARTICLE_FIELDS]

# Stored article rows also carry the file they were read from and their position there.
POSITION_COLUMNS = ["source_file", "file_row"]
STORED_ARTICLE_SCHEMA = T.StructType(
    ARTICLE_FIELDS + [T.StructField("source_file", S), T.StructField("file_row", I)]
)

# One bibliographic article record. Repeatable elements are arrays; attributes
# are ``_Name`` fields and the text of an element with attributes is ``_VALUE``.
_ARTICLE_ID = T.StructType([T.StructField("_IdType", S), T.StructField("_VALUE", S)])
_ID_LIST = T.StructType([T.StructField("ArticleId", T.ArrayType(_ARTICLE_ID))])
_AUTHOR = T.StructType(
    [
        T.StructField("LastName", S),
        T.StructField("ForeName", S),
        T.StructField("Initials", S),
        T.StructField("CollectiveName", S),
    ]
)
_PUB_DATE = T.StructType(
    [
        T.StructField("_PubStatus", S),
        T.StructField("Year", S),
        T.StructField("Month", S),
        T.StructField("Day", S),
    ]
)
#: Spark's name for a field that takes the child elements that a schema does not name.
OTHER_CHILDREN = "xs_any"
_REFERENCE = T.StructType(
    [
        T.StructField("Citation", S),
        T.StructField("ArticleIdList", _ID_LIST),
        T.StructField(OTHER_CHILDREN, T.ArrayType(S)),
    ]
)
CORRUPT_COLUMN = "_corrupt_record"

# The parts of an article record that carry its pmid, for lookups by id.
PUBMED_ID_SCHEMA = T.StructType(
    [
        T.StructField(
            "MedlineCitation",
            T.StructType([T.StructField("PMID", T.StructType([T.StructField("_VALUE", S)]))]),
        ),
        T.StructField("PubmedData", T.StructType([T.StructField("ArticleIdList", _ID_LIST)])),
        T.StructField(CORRUPT_COLUMN, S),
    ]
)

PUBMED_ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField(
            "MedlineCitation",
            T.StructType(
                [
                    T.StructField("PMID", T.StructType([T.StructField("_VALUE", S)])),
                    T.StructField(
                        "Article",
                        T.StructType(
                            [
                                T.StructField("Journal", T.StructType([T.StructField("Title", S)])),
                                T.StructField("ArticleTitle", S),
                                T.StructField(
                                    "ELocationID",
                                    T.ArrayType(
                                        T.StructType(
                                            [T.StructField("_EIdType", S), T.StructField("_VALUE", S)]
                                        )
                                    ),
                                ),
                                T.StructField(
                                    "AuthorList",
                                    T.StructType([T.StructField("Author", T.ArrayType(_AUTHOR))]),
                                ),
                                T.StructField("Language", T.ArrayType(S)),
                            ]
                        ),
                    ),
                    T.StructField(
                        "KeywordList",
                        T.ArrayType(
                            T.StructType(
                                [
                                    T.StructField(
                                        "Keyword",
                                        T.ArrayType(S),
                                    )
                                ]
                            )
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(
            "PubmedData",
            T.StructType(
                [
                    T.StructField(
                        "History",
                        T.StructType([T.StructField("PubMedPubDate", T.ArrayType(_PUB_DATE))]),
                    ),
                    T.StructField("ArticleIdList", _ID_LIST),
                    T.StructField(
                        "ReferenceList",
                        T.ArrayType(
                            T.StructType([T.StructField("Reference", T.ArrayType(_REFERENCE))])
                        ),
                    ),
                ]
            ),
        ),
        T.StructField(CORRUPT_COLUMN, S),
    ]
)

# A record of an update file: an article, or the pmids that a deletion record lists.
UPDATE_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("PMID", T.ArrayType(T.StructType([T.StructField("_VALUE", S)]))),
        *PUBMED_ARTICLE_SCHEMA.fields,
    ]
)
