"""The fisheries model: staging, warehouse, marts, indicators and the layer pipeline."""
