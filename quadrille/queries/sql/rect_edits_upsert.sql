SELECT * FROM edited_rects
