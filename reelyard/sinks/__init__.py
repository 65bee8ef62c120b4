"""Writers for file formats, exports, published files and stored tables. All are safe to rerun."""
