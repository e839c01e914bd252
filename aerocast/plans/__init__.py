"""End-to-end compositions of sources and operators, one module per domain."""
