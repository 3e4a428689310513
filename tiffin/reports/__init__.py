"""Reports for analysts and finance.

Each report is a DataFrame transformation with an entry point that reads its inputs from the warehouse at
``root`` if given, otherwise directly from the feeds in ``source_dir``.
"""
