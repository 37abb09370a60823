"""Sources: reading stored tables, landed pages, XML documents and the rate table."""
