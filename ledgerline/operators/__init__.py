"""Generic DataFrame operators the retail models are built from."""
