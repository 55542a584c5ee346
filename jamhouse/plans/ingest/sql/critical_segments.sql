-- The critical rows of the segment file.
SELECT * FROM ${extract_road_segments} WHERE est_axe_critique
