"""Operators that turn crawled text into training data, and the jobs that apply them.

Each module holds one operator on DataFrames: ``mixing``, ``languages``, ``simhash``,
``vector_search``, ``toxicity``, ``licences``, ``personal_data``, ``decontamination``,
``page_text``, ``url_rules``, ``collocations``, ``packing`` and ``negatives``. ``jobs`` applies them
to whole tables. Nothing else in the library depends on this package.
"""
