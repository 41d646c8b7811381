-- One row per recipe and cleaned tag-list element.
with rt as (select recipe_id, recipe_name, lower(trim(replace(raw, '"', ''), ' ')) as recipe_tag
           from (select recipe_id, recipe_name, unnest(tag_list) as raw from recipe) t)
select recipe_id, recipe_name, recipe_tag from rt
