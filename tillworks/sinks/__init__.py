"""Writers for reports, exports and tables maintained by streaming jobs."""
