"""Invented web addresses, sorted by hand, from which the address filter learns."""

# Gambling, pills, adult pages, quick money, and advertising or tracking hosts.
BLOCKED = """
https://casino-royal.example/en/1 http://www.best-casino.example/play.html https://online-casinos.example/fr/22
https://win-big-casino.example/slots?id=3 http://jackpot-win.example/de/8 https://mega-slots.example/bonus
https://poker-stars-win.example/es/5.html http://sport-bets.example/live https://bets-today.example/en/31
https://free-betting.example/odds/7 http://m.bet-win.example/en/6 https://free-spins.example/en/9/
https://cheap-pills.example/buy http://pills-online.example/en/12 https://www.buy-cheap-meds.example/order/4
http://viagra-shop.example/de/2 https://cheap-pharmacy.example/pills?x=1 https://diet-pills.example/fr/3.html
http://xxx-videos.example/1 https://free-porn.example/en/44 https://adult-cams.example/live/ http://sexy-chat.example/m/2
https://payday-loans.example/apply http://fast-cash-loan.example/en/5 https://get-rich-quick.example/es/1
http://free-money-win.example/claim https://free-gift-cards.example/en/71 http://win-free-phone.example/prize
https://ads-server.example/banner/1 http://track-ads.example/pixel?id=8 https://click-track.example/en/3
http://adserver-click.example/c/9 https://banner-ads.example/728x90 https://ad-tracker.example/t/5.html
http://popup-ads.example/en/2 https://www.tracking-pixel.example/p/1 http://cheap-watches.example/replica/6
https://crack-keygen.example/download/8 http://free-downloads-crack.example/en/15 https://torrent-crack.example/12
"""

# Ordinary sites of many kinds, with the same sorts of paths.
ALLOWED = """
https://www.city-library.example/en/1 http://daily-news.example/fr/22 https://news.morning-post.example/en/31.html
https://blog.gardening.example/de/8 http://history-museum.example/es/5 https://www.university.example/courses?id=3
https://docs.software-guide.example/en/12/ http://weather.example/today https://recipes.example/soup/7
https://m.train-times.example/en/6 http://www.hospital.example/contact https://science-journal.example/en/44.html
https://wiki.example/mountain http://council.example/de/2 https://school-maths.example/fr/3.html
https://blog.thornton.example/en/9/ http://anderson.example/about https://www.reading-room.example/es/1
http://theatre.example/play/4 https://radio-north.example/live https://forum.woodwork.example/en/71
http://travel-notes.example/paris https://www.language-lessons.example/en/5 http://birdwatching.example/owl/2
https://physics.example/notes?x=1 http://m.chess-club.example/en/15 https://painting.example/gallery/8
http://the-herald.example/en/3 https://tenants.example/de/6 https://www.orchestra.example/en/2
http://street-maps.example/bridge/9 https://bicycle-repair.example/en/27.html http://tion-press.example/fr/18
https://blog.heathen-poets.example/en/30 http://www.thinking.example/en/13 https://ther-valley.example/de/11
http://m.north-shore.example/en/40?page=2 https://ration-store.example/es/16 http://www.inner-garden.example/en/21#top
https://stone-bridge.example/en/14 http://blog.shoreline.example/fr/24 https://anthology.example/en/19/
http://www.otherland.example/en/33?page=2&ref=x https://nation.example/de/25.html http://lynden.example/en/50
https://blog.edition.example/es/29 http://wheatfield.example/en/37 https://m.another-view.example/fr/28#top
http://www.hourglass.example/en/26 https://fathers.example/en/17/ http://stand.example/de/20 https://m.render.example/en/10
"""
