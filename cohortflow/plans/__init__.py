"""Jobs: compositions of sources and operators that write tables and return results."""
