-- Fields added, removed or changed between each release's layout and the previous release's.
WITH l AS (SELECT DISTINCT release, name, start, width, is_text FROM layout_fields),
r AS (SELECT release, lag(release) OVER (ORDER BY release) AS previous FROM (SELECT DISTINCT release FROM l)),
new AS (SELECT r.release, l.name, l.start, l.width, l.is_text FROM r JOIN l ON l.release = r.release WHERE r.previous IS NOT NULL),
old AS (SELECT r.release, l.name, l.start, l.width, l.is_text FROM r JOIN l ON l.release = r.previous),
b AS (SELECT coalesce(new.release, old.release) AS release, coalesce(new.name, old.name) AS name,
    old.start AS old_start, new.start AS new_start, old.width AS old_width, new.width AS new_width,
    old.is_text AS old_text, new.is_text AS new_text
  FROM new FULL JOIN old ON new.release = old.release AND new.name = old.name)
SELECT release, name,
  CASE WHEN old_start IS NULL THEN 'added' WHEN new_start IS NULL THEN 'removed' ELSE 'changed' END AS change,
  old_start, new_start, old_width, new_width
FROM b WHERE old_start IS NULL OR new_start IS NULL OR old_start <> new_start OR old_width <> new_width OR old_text <> new_text
